"""Hashed words and word shingles of whole texts, computed over all texts of a batch at once.

Words are the runs of bytes between ASCII white space, with A-Z lower-cased. A word's hash is a
polynomial in its bytes modulo 2**64, read off a running sum over a run of texts, then mixed. Runs are
short, since hashing holds dozens of bytes for each byte of a run.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_FACTORS = np.array([0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0xD6E8FEB86659FD93, 0xFF51AFD7ED558CCD,
                     0xC4CEB9FE1A85EC53, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB, 0x8EBC6AF09C88C6E3], dtype=np.uint64)
_CHUNK_BYTES = 1 << 18
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
#: White space and all ASCII punctuation.
_BREAK = ~np.array([b >= 128 or chr(b).isalnum() for b in range(256)])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_powers: dict[int, np.ndarray] = {}


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit numbers that spreads every input bit over the output."""
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _power(base: int, n: int) -> np.ndarray:
    have = _powers.get(base)
    if have is None or len(have) < n:
        factors = np.full(1 << max(19, (n - 1).bit_length()), base, dtype=np.uint64)
        factors[0] = 1
        have = _powers[base] = np.multiply.accumulate(factors)
    return have[:n]


def _groups(texts: Iterable[str | None]) -> Iterator[list[bytes]]:
    """The texts as bytes, in runs of bounded size (a longer text forms its own run)."""
    run, size = [], 0
    for text in texts:
        raw = (text or "").encode("utf-8", "surrogatepass")
        if run and size + len(raw) > _CHUNK_BYTES:
            yield run
            run, size = [], 0
        run.append(raw)
        size += len(raw) + 1
    if run:
        yield run


def word_hashes(texts: Iterable[str | None], punctuation: bool = True) -> Iterator[np.ndarray]:
    """For each text, the hashes of its words in order; without ``punctuation`` it breaks words."""
    for hashes, _ in word_hashes_and_ends(texts, punctuation):
        yield hashes


def word_hashes_and_ends(texts: Iterable[str | None], punctuation: bool = True) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each text, the hashes of its words and each word's last two bytes as one number."""
    for run in _groups(texts):
        joined = np.frombuffer(b"\n".join(run) + b"\n", dtype=np.uint8)
        space = (_SPACE if punctuation else _BREAK)[joined]
        # A word starts where white space ends, and ends where it begins.
        edge = np.flatnonzero(np.diff(space.view(np.int8), prepend=1))
        starts, ends = edge[::2], edge[1::2]
        summed = np.zeros(len(joined) + 1, dtype=np.uint64)
        np.cumsum((_LOWER[joined].astype(np.uint64) + np.uint64(1)) * _power(_BASE, len(joined)), out=summed[1:])
        hashes = mixed((summed[ends] - summed[starts]) * _power(_INVERSE, len(joined))[starts])
        bounds = np.cumsum([len(raw) + 1 for raw in run])
        lower = _LOWER[joined].astype(np.int64)
        tails = lower[ends - 1] * 256 + np.where(ends - starts > 1, lower[np.maximum(ends, 2) - 2], 0)
        cuts = np.searchsorted(starts, bounds[:-1])
        yield from zip(np.split(hashes, cuts), np.split(tails, cuts), strict=True)


def shingle_set(words: np.ndarray, width: int) -> np.ndarray:
    """The sorted distinct hashes of the text's ``width``-word shingles.

    A shorter text has its whole sequence as one shingle, a text without words none.
    """
    if not len(words):
        return words
    k = min(width, len(words))
    n = len(words) - k + 1
    joined = np.full(n, k, dtype=np.uint64)
    for i in range(k):
        joined += words[i:i + n] * _FACTORS[i]
        joined = mixed(joined)
    joined.sort()
    keep = np.ones(n, dtype=bool)
    np.not_equal(joined[1:], joined[:-1], out=keep[1:])
    return joined[keep]


def shingle_sets(texts: Iterable[str | None], width: int) -> Iterator[np.ndarray]:
    for words in word_hashes(texts):
        yield shingle_set(words, width)

