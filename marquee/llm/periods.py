"""Periodic runs of words, found with string synchronising sets.

A run is a stretch of words that repeats with a period ``q`` at least four times. Its period lies
between some power of two ``t`` and ``2 * t``, and it is found at that scale. A position is
synchronising at scale ``t`` when the smallest hash among the ``t``-word windows that begin on the
next ``t + 1`` words stands on the first or the last of them. That depends on the ``2 * t`` words
from there on alone, so a run's synchronising positions recur with its period, and two neighbouring
positions with equal contexts propose their distance as a period. Windows inside stretches of a much
smaller period are left out of the choice, which keeps the sets sparse; such stretches were found
before, at smaller scales or, for periods below ``SMALL``, by comparing neighbours directly. Every
proposal is extended word by word, so each reported run is exact.

Many documents are searched as one string, each ended by a symbol that occurs nowhere else.

Defined cases: null and empty texts have no words and no runs; documents keep one row each, also
repeated ones; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REPEATS, LEAST_WORDS = 4, 6
SMALL = 4
SLICE_BYTES = 8 << 20
_TOP = np.uint64(2**64 - 1)
_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def _joined_hash(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The hash of two neighbouring windows, from theirs."""
    h = left * np.uint64(0x9E3779B97F4A7C15) + right
    h ^= h >> np.uint64(29)
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(32)
    return h


def _equal_stretch(codes: np.ndarray, at: np.ndarray, period: np.ndarray, step: int, block: int) -> np.ndarray:
    """How many words in a row, from ``at`` on in direction ``step``, equal the word a period later."""
    length = np.zeros(len(at), dtype=np.int64)
    going = np.arange(len(at))
    while len(going):
        x = (at[going] + step * length[going])[:, None] + step * np.arange(block)
        same = codes.take(x, mode="clip") == codes.take(x + period[going][:, None], mode="clip")
        whole = same.all(axis=1)
        length[going] += np.where(whole, block, same.argmin(axis=1))
        going = going[whole]
        block *= 2
    return length


def _small_periods(codes: np.ndarray, period: int) -> np.ndarray:
    """Stretches whose smallest period is ``period`` (1, 2 or 3), as rows of start, length, period."""
    same = np.concatenate([[False], codes[period:] == codes[:-period], [False]]).astype(np.int8)
    edges = np.diff(same)
    start, end = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1) + period
    kept = end - start >= REPEATS * period
    if period > 1:
        # A period of 2 or 3 is the smallest one unless all words are equal.
        kept &= np.any([codes[start] != codes[start + i] for i in range(1, period)], axis=0)
    return np.stack([start, end - start, np.full(len(start), period)], axis=1)[kept]


def _scale_periods(codes: np.ndarray, windows: np.ndarray, scale: int, found: np.ndarray) -> np.ndarray:
    """Runs with a period from ``scale`` to below twice of it; ``windows`` are the hashes of all
    stretches of ``scale`` words, ``found`` the runs of smaller periods."""
    ids = windows
    dull = found[(found[:, 2] * REPEATS <= scale) & (found[:, 1] >= scale)]
    if len(dull):
        depth = np.bincount(dull[:, 0], minlength=len(ids) + 1) - np.bincount(
            dull[:, 0] + dull[:, 1] - scale + 1, minlength=len(ids) + 1)
        ids = np.where(np.cumsum(depth)[:len(ids)] > 0, _TOP, ids)
    least, width = ids, 1
    while width < scale:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    least = np.minimum(least[:-1], least[1:])
    at = np.flatnonzero(((least == ids[:len(least)]) | (least == ids[scale:])) & (least != _TOP))
    context = _joined_hash(windows[at], windows[at + scale])
    order = np.argsort(context, kind="stable")
    first, gap = at[order[:-1]], np.diff(at[order])
    paired = (np.diff(context[order]) == 0) & (gap >= scale) & (gap < 2 * scale)
    first, gap = first[paired], gap[paired]
    # Proposals of one run overlap; the first of them speaks for all.
    order = np.lexsort((first, gap))
    first, gap = first[order], gap[order]
    lead = np.ones(len(first), dtype=bool)
    lead[1:] = (np.diff(gap) != 0) | (np.diff(first) > 2 * scale)
    first, gap = first[lead], gap[lead]
    before = _equal_stretch(codes, first - 1, gap, -1, scale)
    after = _equal_stretch(codes, first, gap, 1, 2 * scale)
    runs = np.stack([first - before, before + after + gap, gap], axis=1)
    return np.unique(runs[runs[:, 1] >= REPEATS * gap], axis=0)


def runs_of(codes: np.ndarray, longest: int) -> np.ndarray:
    """All runs of a sequence of word numbers as rows of start, length, period, by start and period.

    The sequence begins and ends with symbols that occur nowhere else, as does each document in it;
    ``longest`` is the largest number of words of one document.
    """
    found = np.concatenate([_small_periods(codes, p) for p in range(1, SMALL) if len(codes) > p]
                           or [np.zeros((0, 3), dtype=np.int64)])
    windows = _joined_hash(codes.astype(np.uint64), np.uint64(1))
    scale = 1
    while scale * REPEATS <= longest:
        if scale >= SMALL:
            found = np.concatenate([found, _scale_periods(codes, windows, scale, found)])
        windows = _joined_hash(windows[:-scale], windows[scale:])
        scale *= 2
    found = found[found[:, 1] >= LEAST_WORDS]
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def _strongest(runs: np.ndarray) -> dict[str, int]:
    """The run with the greatest exact length per period; ties go to the smallest start, then period."""
    ratio = runs[:, 1] / runs[:, 2]
    near = runs[ratio >= ratio.max() * (1 - 1e-9)].tolist()
    start, length, period = max(near, key=lambda r: (Fraction(r[1], r[2]), -r[0], -r[2]))
    return {"start": start, "length": length, "period": period}


def _searched(ids: pa.Array, texts: pa.Array) -> pa.RecordBatch:
    split = pc.ascii_split_whitespace(texts.fill_null(""))
    words = split.flatten()
    solid = pc.not_equal(words, "")
    ends = np.concatenate([[0], np.cumsum(solid.to_numpy(zero_copy_only=False))])[split.offsets.to_numpy() - split.offsets[0].as_py()]
    words = words.filter(solid)
    counts, docs = np.diff(ends), len(texts)
    # Word i of document d stands at place i + d + 1, between symbols of its own.
    place = np.arange(len(words)) + np.repeat(np.arange(docs), counts) + 1
    codes = np.full(len(words) + docs + 1, -1, dtype=np.int64)
    codes[place] = words.dictionary_encode().indices.to_numpy(zero_copy_only=False)
    codes[codes < 0] = len(words) + np.arange(docs + 1)
    runs = runs_of(codes, int(counts.max(initial=0)))
    first = ends[:-1] + np.arange(docs) + 1
    owner = np.searchsorted(first, runs[:, 0], side="right") - 1
    depth = np.bincount(runs[:, 0] + runs[:, 2], minlength=len(codes) + 1) - np.bincount(
        runs[:, 0] + runs[:, 1], minlength=len(codes) + 1)
    kept = (np.cumsum(depth)[:-1] == 0)[place]
    left = np.concatenate([[0], np.cumsum(kept)])[ends]
    texts = pc.binary_join(pa.ListArray.from_arrays(pa.array(left, pa.int32()), words.filter(pa.array(kept))), " ")
    runs[:, 0] -= first[owner]
    bounds = np.searchsorted(owner, np.arange(docs + 1))
    strongest = [_strongest(runs[a:b]) if b > a else None for a, b in zip(bounds[:-1], bounds[1:])]
    listed = pa.StructArray.from_arrays([pa.array(runs[:, i]) for i in range(3)], fields=list(_RUN))
    return pa.RecordBatch.from_arrays(
        [ids, pa.array(counts, pa.int64()), pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), listed),
         pa.array(strongest, _RUN), texts], names=["id", "n_words", "runs", "strongest", "collapsed"])


def _batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = np.cumsum(pc.binary_length(batch.column(1)).fill_null(0).to_numpy(zero_copy_only=False))
        at = 0
        while at < batch.num_rows:
            # As many documents as fit into a slice, and at least one, however long.
            limit = (sizes[at - 1] if at else 0) + SLICE_BYTES
            end = max(at + 1, int(np.searchsorted(sizes, limit, side="right")))
            part = batch.slice(at, end - at)
            yield _searched(part.column(0), part.column(1))
            at = end


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """The periodic runs of every document's words.

    A run is a maximal stretch with smallest period ``q`` of at least ``4 * q`` and 6 words. Returns
    ``<id_col>, n_words``, ``runs`` (start, length and period in words, by start and period),
    ``strongest`` (the run with most repeats, or null) and ``collapsed``, the words joined by single
    spaces with each run cut to its first period.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text).alias("text"))
    run = "struct<start: long, length: long, period: long>"
    found = rows.mapInArrow(_batches, f"id long, n_words long, runs array<{run}>, strongest {run}, collapsed string")
    return found.withColumnRenamed("id", id_col)


def run_digests(found: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The runs of ``periodic_runs`` as counts and digests: number of runs, the strongest run with its
    exponent in thousandths, and SHA-256 of all runs (``start,length,period`` lines) and of the
    collapsed text."""
    line = lambda r: F.concat(F.concat_ws(",", r.start.cast("string"), r.length.cast("string"), r.period.cast("string")), F.lit("\n"))
    return found.select(
        id_col, F.size("runs").cast("long").alias("n_runs"), "strongest.start", "strongest.length", "strongest.period",
        F.expr("1000 * strongest.length div strongest.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", line), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
