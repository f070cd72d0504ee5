"""Line-first document cleaning in native column expressions.

Every line is judged by itself: does it hold a sentence, is it a menu, is it decorated with
symbols or shouting, does a word stutter on, is it site boilerplate? Failing lines are cut out. Only then is the document judged, by how much of its text the cuts took away, together with
base rules on its length and on repeated passages. All of it is row-local, so the job is one scan
without a shuffle.

Defined cases: a null text counts as an empty one; a text without words is rejected; blank lines
are neither failures nor text; repeated rows are judged alike. Columns that the rules do not read
pass through ``clean_documents`` unchanged, whatever their names.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.text import SOLID, bind, count_of, whole, words_of

SYMBOLS = r"[#*$%&|<>]"
DECORATION = r"[#*$%&|<>!]"
MENU_MARKS = "[|»›•·]"
#: Quotation marks in pairs («a», »a«, »a», ‹a›, ›a‹, ›a›) and the dot inside a word, as in Catalan.
QUOTED = (
    r"«([^«»]*)»|»([^«»]*)«|(?<!\S)»(?=\S)([^«»]*)(?<=\S)»|"
    r"‹([^‹›]*)›|›([^‹›]*)‹|(?<!\S)›(?=\S)([^‹›]*)(?<=\S)›|(?<=\p{L})·(?=\p{L})"
)
SENTENCE_MARKS = "[.!?…:;。！？：；؟؛۔]"
#: Letters of scripts that end sentences with other marks or with none, such as Devanagari and Thai.
UNMARKED_LETTERS = (
    r"[\p{L}\p{M}&&[^\p{IsLatin}\p{IsGreek}\p{IsCyrillic}\p{IsArabic}\p{IsHebrew}\p{IsGeorgian}"
    r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsHangul}\p{IsInherited}\p{IsCommon}]]"
)
STUTTER = r"(?<!\S)(\S++)(?:\s\1(?!\S)){3,}+"
BOILERPLATE = (
    r"(?i)\b(all rights reserved|privacy policy|terms of (use|service)|cookie (policy|settings)|"
    r"accept (all )?cookies|enable javascript|subscribe to our newsletter|sign up for our newsletter|"
    r"skip to (main )?content|back to top|share on (facebook|twitter)|lorem ipsum)\b"
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds of the line and document rules. Shares of a line are shares of its characters, which
    also measure texts written without spaces.

    ``min_words``, ``max_repeat_pct``: base rules on the whole text. ``menu_marks``: separators
    that make a line a menu, where they are more than ``max_menu_pct`` of it. ``max_marked_pct``:
    share of a line that may be symbols or exclamation marks. ``max_filler_pct``: share that may be
    one word said over and over, or boilerplate. ``open_line``: a line without any sentence mark
    fails from this many characters on, if its script uses such marks; shorter ones pass as
    headings. ``max_lost_pct``: share of the text that cuts may take.
    """

    min_words: int = 20
    max_repeat_pct: int = 30
    menu_marks: int = 3
    max_menu_pct: int = 2
    max_marked_pct: int = 8
    max_filler_pct: int = 20
    open_line: int = 80
    max_lost_pct: int = 40


def joined_neighbours(items: Column, gap: int) -> Column:
    """Hashes of every element with the one ``gap`` places on."""
    n = F.size(items) - gap
    return F.zip_with(F.slice(items, 1, n), F.slice(items, gap + 1, n), lambda a, b: F.xxhash64(a, b))


def repeated_word_count(words: Column) -> Column:
    """How many words lie in an 8-word window that occurs at least twice in the text.

    Windows are compared by 64-bit hashes, built by joining pairs to fours and fours to eights. A
    text whose fours are all different has no repeated eight, so most texts stop there. Only where
    eights repeat too are they sorted, and the words that repeated ones cover counted once each.
    """
    def covered(w: Column) -> Column:
        placed = F.sort_array(F.transform(w, lambda x, i: F.struct(x.alias("h"), i.alias("p"))))
        starts = bind(placed, lambda s: F.sort_array(F.transform(
            F.filter(F.transform(s, lambda x, i: F.struct(
                x.p.alias("p"),
                (F.coalesce(F.get(s, i - 1).h == x.h, F.lit(False))
                 | F.coalesce(F.get(s, i + 1).h == x.h, F.lit(False))).alias("again"))),
                lambda x: x.again), lambda x: x.p)))
        return bind(starts, lambda p: F.aggregate(
            F.transform(p, lambda x, i: F.least(F.lit(8), F.coalesce(F.get(p, i + 1) - x, F.lit(8)))),
            F.lit(0), lambda a, b: a + b))

    fours = bind(joined_neighbours(words, 1), lambda pairs: joined_neighbours(pairs, 2))
    repeats = lambda windows: F.size(F.array_distinct(windows)) < F.size(windows)
    counted = bind(fours, lambda f: F.when(repeats(f), bind(joined_neighbours(f, 4), lambda e: F.when(
        repeats(e), covered(e)).otherwise(0))).otherwise(0))
    return F.when(F.size(words) > 8, counted).otherwise(0).cast("long")


def is_menu(line: Column, rules: QualityRules) -> Column:
    """True where separators part the line into short items; quotation marks in pairs are none."""
    many = lambda marks: (marks >= rules.menu_marks) & (marks * 100 > F.length(line) * rules.max_menu_pct)
    # Few lines hold enough marks at all, so only those are read again without their quotations.
    return many(count_of(line, MENU_MARKS)) & bind(
        count_of(F.regexp_replace(line, QUOTED, "$1$2$3$4$5$6"), MENU_MARKS), many)


def mostly(line: Column, pattern: str, rules: QualityRules) -> Column:
    """True where matches of ``pattern`` take more of the line than filler may."""
    rest = F.length(F.regexp_replace(line, pattern, ""))
    return line.rlike(pattern) & ((F.length(line) - rest) * 100 > F.length(line) * rules.max_filler_pct)


def line_fails(line: Column, rules: QualityRules) -> Column:
    """True for a line that is a menu, decoration, shouting, stuttering, boilerplate or no sentence."""
    return bind(count_of(line, DECORATION), lambda marks: (
        (marks >= 3) & (marks * 100 > F.length(line) * rules.max_marked_pct)
    )) | is_menu(line, rules) | (
        (F.length(line) >= rules.open_line) & ~line.rlike(SENTENCE_MARKS)
        & (count_of(line, UNMARKED_LETTERS) * 2 < F.length(line))
    ) | mostly(line, STUTTER, rules) | mostly(line, BOILERPLATE, rules)


def judged_lines(text: Column, rules: QualityRules) -> Column:
    """The text's lines as ``(line, fails)``."""
    return F.transform(F.split(whole(text), "\n", -1),
                       lambda x: F.struct(x.alias("line"), line_fails(x, rules).alias("fails")))


def _measured(docs: DataFrame, text: str, rules: QualityRules) -> DataFrame:
    """``docs`` as the struct ``_row`` beside every measure the verdict needs."""
    t = whole(F.col("_row")[text])
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row"))
    parts = rows.withColumns({"_words": words_of(t), "_judged": judged_lines(t, rules)})
    spoken = F.filter(F.transform(F.col("_judged"), lambda x: x.line), lambda x: x.rlike(SOLID))
    # The measures leave through a one-row generator: filters on them then stay above it instead of
    # being pushed down as second copies of the whole computation.
    return parts.select("_row", F.inline(F.array(F.struct(
        F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        F.length(t).alias("_length"),
        count_of(t, SYMBOLS).cast("long").alias("n_symbols"),
        bind(spoken, lambda s: F.size(s) - F.size(F.array_distinct(s))).cast("long").alias("n_dup_lines"),
        repeated_word_count(F.col("_words")).alias("n_repeat_words"),
        F.array_join(F.transform(F.filter("_judged", lambda x: ~x.fails), lambda x: x.line), "\n").alias("clean_text"),
        F.size(F.filter("_judged", lambda x: x.fails)).cast("long").alias("n_cut_lines"),
    ))))


def quality_report(docs: DataFrame, id_col: str = "doc_id", text: str = "text",
                   rules: QualityRules = QualityRules()) -> DataFrame:
    """Measures, verdict and cleaned text of every document.

    Returns ``<id_col>, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
    kept, n_cut_lines, clean_text``, one row per input row.
    """
    measured = _measured(docs.select(id_col, text), text, rules)
    return measured.select(F.col("_row")[id_col].alias(id_col), "n_words", "word_chars", "n_symbols", "n_dup_lines",
                           "n_repeat_words", *_verdict(rules), "n_cut_lines", "clean_text")


def _verdict(rules: QualityRules) -> tuple[Column, Column]:
    failed = (F.col("n_words") < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_repeat_pct * F.col("n_words"))
    enough = 100 * F.length("clean_text") >= (100 - rules.max_lost_pct) * F.col("_length")
    return failed.alias("base_failed"), (~failed & enough).alias("kept")


def clean_documents(docs: DataFrame, text: str = "text", length: str | None = None,
                    rules: QualityRules = QualityRules()) -> DataFrame:
    """The documents that pass, with failing lines cut from their text and the columns of ``docs``.

    ``length`` names a column that holds the text's length and is brought up to date.
    """
    judged = _measured(docs, text, rules).withColumn("_kept", _verdict(rules)[1]).where("_kept")
    row = {c: F.col("_row")[c] for c in docs.columns}
    row[text] = F.col("clean_text")
    if length:
        row[length] = F.length("clean_text").cast(docs.schema[length].dataType)
    return judged.select(*[v.alias(c) for c, v in row.items()])
