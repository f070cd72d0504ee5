"""Finding license notices in texts by winnowed fingerprints and banded alignment.

Every template's word triples are hashed and winnowed (of each window the one that the fewest templates
have is kept, the smallest hash on ties) into one small inverted index. A text's triples are looked up there; runs of hits near one diagonal
make a template a candidate at a place. A local alignment in a narrow band around that diagonal then
tells how much of the template is there and which span it covers, with words changed, added or left
out. A match counts only if the words that tell the license from its other versions and variants stand
in it unchanged. Of overlapping matches the one with the most matched words is reported.

Defined cases: null and empty texts have no match; a notice that occurs twice is reported twice;
equal matches are settled by template name; repeated rows are reported alike.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.license_notices import Notice, known_notices
from marquee.llm.shingles import mixed, word_hashes

GRAM, WINDOW, BAND = 3, 3, 6
_WORD = re.compile(r"(?:[A-Za-z0-9]|[^\x00-\x7f])+")


def grams(words: np.ndarray) -> np.ndarray:
    n = len(words) - GRAM + 1
    if n <= 0:
        return words[:0]
    out = words[:n].copy()
    for i in range(1, GRAM):
        out = mixed(out + words[i:i + n])
    return out


def winnow(hashes: np.ndarray, shared: Mapping[int, int]) -> list[int]:
    """Positions of each window's triple that the fewest templates share (the smallest hash on ties)."""
    rank = [(shared[h], h) for h in hashes.tolist()]
    spans = range(max(1, len(rank) - WINDOW + 1)) if rank else ()
    return sorted({min(range(i, min(i + WINDOW, len(rank))), key=rank.__getitem__) for i in spans})


def holds(words: np.ndarray, phrase: bytes) -> bool:
    """Whether the phrase's words follow each other in ``words``."""
    data = words.tobytes()
    at = data.find(phrase)
    while at % words.itemsize and at > 0:
        at = data.find(phrase, at + 1)
    return at >= 0


class NoticeIndex:
    """Inverted index from winnowed fingerprints to template places."""

    def __init__(self, notices: tuple[Notice, ...]):
        self.words = list(word_hashes([text for _, text, _ in notices], punctuation=False))
        self.phrases = [[p.tobytes() for p in word_hashes(phrases, punctuation=False)] for _, _, phrases in notices]
        hashes = [grams(words) for words in self.words]
        shared = Counter(h for one in hashes for h in set(one.tolist()))
        places = defaultdict(list)
        for t, one in enumerate(hashes):
            for at in winnow(one, shared):
                places[int(one[at])].append((t, at))
        self.places: Mapping[int, list[tuple[int, int]]] = places
        self.keys = np.array(sorted(places), dtype=np.uint64)

    def told_apart(self, words: np.ndarray, t: int) -> bool:
        """Whether the phrases that only this license has are all among the words."""
        return all(holds(words, phrase) for phrase in self.phrases[t])

    def candidates(self, words: np.ndarray) -> list[tuple[int, int]]:
        """``(template, diagonal)`` for every run of fingerprint hits."""
        hashes = grams(words)
        at = np.minimum(np.searchsorted(self.keys, hashes), len(self.keys) - 1)
        found = defaultdict(list)
        for i in np.flatnonzero(self.keys[at] == hashes).tolist():
            for t, place in self.places[int(hashes[i])]:
                if not found[t] or i - place - found[t][-1] > BAND:
                    found[t].append(i - place)
        return [(t, diagonal) for t, diagonals in found.items() for diagonal in diagonals]

    def align(self, words: np.ndarray, t: int, diagonal: int) -> tuple[int, int, int]:
        """Best local alignment in the band: matched template words and the span ``[first, last)``."""
        template = self.words[t].tolist()
        low = max(0, diagonal - BAND)
        text = words[low:diagonal + len(template) + BAND].tolist()
        # A cell holds (score, matched, first word); a match scores 2, any edit costs 1.
        above = {}
        best = (0, 0, 0, 0)
        for i, word in enumerate(template):
            row = {}
            centre = i + diagonal - low
            for j in range(max(0, centre - BAND), min(len(text), centre + BAND + 1)):
                score, matched, first = above.get(j - 1, (0, 0, j))
                cell = (score + 2, matched + 1, first) if text[j] == word else (score - 1, matched, first)
                for other in (above.get(j), row.get(j - 1)):
                    if other and other[0] - 1 > cell[0]:
                        cell = (other[0] - 1, *other[1:])
                row[j] = cell if cell[0] > 0 else (0, 0, j + 1)
                if cell[0] > best[0]:
                    best = (*cell, j + 1)
            above = row
        return best[1], low + best[2], low + best[3]

    def scan(self, words: np.ndarray, coverage: float) -> list[tuple[int, float, int, int]]:
        """Matches ``(template, coverage, first word, end)`` that do not overlap, in text order."""
        matches = set()
        for t, diagonal in self.candidates(words):
            if not self.told_apart(words[max(0, diagonal - BAND):diagonal + len(self.words[t]) + BAND], t):
                continue
            matched, first, end = self.align(words, t, diagonal)
            if matched >= coverage * len(self.words[t]) and self.told_apart(words[first:end], t):
                matches.add((-matched, first, end, t))
        chosen = []
        for less, first, end, t in sorted(matches):
            if all(end <= a or first >= b for _, _, a, b in chosen):
                chosen.append((t, -less / len(self.words[t]), first, end))
        return sorted(chosen, key=lambda m: m[2])


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text: str = "text",
                  notices: tuple[Notice, ...] | None = None, coverage: float = 0.8) -> DataFrame:
    """Every license notice of every text.

    Returns ``<id_col>, license, notice, coverage, start_char, end_char, matched_text``, one row per
    match, with character places from 0. ``notices`` are by default those of ``known_notices``.
    """
    notices = notices or known_notices()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = NoticeIndex(notices)
        for batch in batches:
            ids, texts, out = batch.column("id"), batch.column("text").to_pylist(), []
            for i, words in enumerate(word_hashes(texts, punctuation=False)):
                matches = index.scan(words, coverage) if len(words) >= GRAM else []
                if matches:
                    spans = [m.span() for m in _WORD.finditer(texts[i])]
                    out += [(i, notices[t][0], notices[t][1], share, spans[a][0], spans[b - 1][1],
                             texts[i][spans[a][0]:spans[b - 1][1]]) for t, share, a, b in matches]
            columns = list(zip(*out, strict=True)) or [()] * 7
            kinds = [pa.string(), pa.string(), pa.float64(), pa.int64(), pa.int64(), pa.string()]
            yield pa.RecordBatch.from_arrays(
                [ids.take(pa.array(columns[0], pa.int64())), *[pa.array(c, k) for c, k in zip(columns[1:], kinds, strict=True)]],
                names=["id", "license", "notice", "coverage", "start_char", "end_char", "matched_text"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), F.col(text).alias("text")).mapInArrow(
        run, f"id {kind}, license string, notice string, coverage double, start_char long, end_char long, matched_text string"
    ).withColumnRenamed("id", id_col)
