"""Quality rules, toxicity and licenses on small built texts. All texts are made up for the tests."""

from __future__ import annotations

import re
from collections import Counter

from pyspark.sql import functions as F

from marquee.llm.license_notices import known_notices
from marquee.llm.licenses import scan_licenses
from marquee.llm.quality import clean_documents, quality_report
from marquee.llm.toxicity import Grammar, score_documents

SCHEMA = "doc_id long, text string, kept string, n_words int"
PROSE = "The river rose slowly in the night and nobody on the bank had seen it come. " * 1


def repeated_words(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    seen = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
    return len({j for i in range(len(words) - 7) if seen[tuple(words[i:i + 8])] > 1 for j in range(i, i + 8)})


def test_quality_measures_match_a_direct_count(spark):
    texts = [None, "", " \n\t ", "one", "a b c d e f g h " * 3, "x " * 9, PROSE + "\n" + PROSE + "\nlast line here",
             "#1 a|b\n#1 a|b\n\n\n", " ".join(str(i % 11) for i in range(60)), "a b \U0001F600"]
    df = spark.createDataFrame([(i, t, "x", 0) for i, t in enumerate(texts)], SCHEMA)
    for r in quality_report(df).collect():
        text = texts[r.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(map(len, words)), repeated_words(text))
        assert (r.n_symbols, r.n_dup_lines) == (len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)))
        assert r.base_failed == (len(words) < 20 or 100 * r.n_repeat_words > 30 * len(words))


def test_failing_lines_are_cut_and_lossy_documents_dropped(spark):
    good = "\n".join(f"Chapter {i} tells how the boat number {i} came home after the long storm." for i in range(4))
    rows = [(1, good + "\nHome | News | Contact | Login", "x", 0), (2, "Home | News | Shop | Login\n" * 9 + "The end.", "x", 0),
            (3, "WOW!! BUY!! NOW!! " * 10, "x", 0), (3, None, None, None)]
    out = clean_documents(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [(r.doc_id, r.text, r.kept) for r in out] == [(1, good, "x")]
    assert clean_documents(spark.createDataFrame([], SCHEMA)).collect() == []


def test_clean_lines_of_any_length_and_script_stay(spark):
    prose = " ".join(f"In year {i} the boat came home after a storm and the crew went ashore to rest." for i in range(12))
    clean = [
        "« Bonjour », dit la voisine en ouvrant la porte. « Il pleut », répondit-il. « Entrez donc », dit-elle alors.",
        "»Guten Tag«, sagte sie. »Es regnet«, sagte er. »Dann komm herein«, rief sie aus der Küche.",
        "»Hei», sanoi hän. »Sataa», vastasi mies. »Tule sisään», huusi nainen keittiöstä.",
        "La col·lecció del col·legi és excel·lent, i la novel·la és la més il·lustrada de totes.",
        prose + " The museum has a privacy policy. " + prose,
        prose + " She said no no no no and left. " + prose,
        "नदी रात में धीरे धीरे बढ़ी और किनारे पर किसी ने उसे आते हुए नहीं देखा था। सुबह होते ही सब लोग नाव लेकर घर लौट आए।",
        "แม่น้ำค่อยๆเพิ่มขึ้นในเวลากลางคืนและไม่มีใครบนฝั่งเห็นมันมาก่อนจนกระทั่งรุ่งเช้าเมื่อเรือทุกลำกลับถึงบ้าน",
    ]
    failing = [
        "Home » News » Contact » Login", "Accueil · Photos · Contact · Aide", "Home|News|Shop|Login",
        "Read our privacy policy and terms of use.", "no no no no north.",
        "a line of plain words that runs on and on without any mark that would end a sentence in it",
    ]
    df = spark.createDataFrame([(i, t, "x", 0) for i, t in enumerate(clean + failing)], SCHEMA)
    cut = {r.doc_id: r.n_cut_lines for r in quality_report(df).collect()}
    assert [i for i, n in sorted(cut.items()) if n] == list(range(len(clean), len(clean) + len(failing)))


def test_grammar_scores_patterns_not_words():
    machine = Grammar({"blorg": 4.0})
    total = lambda text: machine.evidence(text)[0]
    direct = total("you are a blorg")
    assert direct == total("blorg, x. a blorg you are") - total("blorg") == total("I will kill you")
    assert 0 < total("a blorg") < direct
    assert 0 < total("they never said you blorg") < total("he said you blorg") < total("a blorg")
    assert total("kill the time") == total("you. kill") == total("") == total(None) == 0


def test_toxicity_finds_held_out_texts(spark):
    rows, labels = [], []
    for i in range(240):
        toxic = i % 3 == 0
        rows.append((i, f"we walk by the lake {i} and you {'blorg grumf blorg' if toxic else 'rest there'}, then home.", "x", 0))
        labels.append((i, int(toxic)))
    rows += [(900, None, None, None), (901, "", "x", 1), (None, "quiet", "x", 1)]
    out = score_documents(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(labels + [(5, None), (6, 0), (6, 1)], "doc_id long, toxic int"),
                          F.col("doc_id") % 5 != 0)
    got = out.collect()
    assert len(got) == len(rows) and all(0 <= r.score <= 1 for r in got)
    assert all(r.predicted == (r.doc_id is not None and r.doc_id < 900 and r.doc_id % 3 == 0) for r in got)


def test_license_notices_with_edits_and_spans(spark):
    edited = "x PERMISSION is hereby granted free of charge to any one person obtaining a copy of the software and associated " \
             "documentation files, to deal in the Software without restriction"
    rows = [(1, edited + ". Licensed under the Apache License, Version 2.0!", "x", 0), (2, None, "x", 0), (3, "", "x", 0),
            (4, "A license to drive. Version 2.0 of the plan.", "x", 0), (5, "é Released under the MIT License", "x", 0)]
    got = scan_licenses(spark.createDataFrame(rows, SCHEMA)).orderBy("doc_id", "start_char").collect()
    assert [(r.doc_id, r.license) for r in got] == [(1, "MIT"), (1, "Apache-2.0"), (5, "MIT")]
    texts = dict((r[0], r[1]) for r in rows)
    assert all(texts[r.doc_id][r.start_char:r.end_char] == r.matched_text for r in got)


def test_versions_and_variants_of_licenses_are_told_apart(spark):
    body = known_notices()
    notices = {
        "This work is licensed under the GNU General Public License, version 2": "GPL-2.0",
        "This work is licensed under the GNU General Public License, version 3": "GPL-3.0",
        "Distributed under the terms of the GNU Lesser General Public License v2.1.": "LGPL-2.1",
        "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software "
        "Foundation; either version 2.1 of the License, or (at your option) any later version.": "LGPL-2.1-or-later",
        "Licensed under CC BY 4.0": "CC-BY-4.0", "Licensed under CC BY-SA 4.0.": "CC-BY-SA-4.0", "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 3.0 Unported License": "CC-BY-SA-3.0",
        "// SPDX-License-Identifier: AGPL-3.0-or-later": "AGPL-3.0-or-later", "# SPDX-License-Identifier: MIT": "MIT",
        "released under the GPLv3": "GPL-3.0", "Available under the Apache License 2.0": "Apache-2.0", "under the Apache License, Version 7.0": None,
        "Licensed under the Creative Commons Attribution-Something 4.0 License": None, "The license was issued by the city.": None,
    }
    rows = [(i, f"Some words before. {text}\nAnd some words after it.", "x", 0) for i, text in enumerate(notices)]
    rows += [(100 + t, text, "x", 0) for t, (_, text, _) in enumerate(body)]
    got = {}
    for r in scan_licenses(spark.createDataFrame(rows, SCHEMA)).collect():
        got.setdefault(r.doc_id, []).append(r.license)
    assert [got.get(i) for i in range(len(notices))] == [name and [name] for name in notices.values()]
    assert {t: got.get(100 + t) for t in range(len(body))} == {t: [name] for t, (name, _, _) in enumerate(body)}
