"""SentencePiece encoding and decoding by suffix-array matching, over whole tables.

A batch's distinct word chunks are laid end to end and their suffixes sorted. Binary search in that
order finds the range of suffixes that begin with a piece, which gives every occurrence of every
piece as an edge between two positions. The edges are sorted by end position and relaxed from left to right.
For a merge vocabulary the encoding of a prefix ends in exactly one piece: the one that merging
keeps apart from the last piece before it. An edge is therefore accepted if merging the two pieces'
characters gives back those two pieces, and the accepted edges spell the model's own encoding.

Vocabulary files are those of the public format; the model's library reads the pieces and scores.
Defined cases: null texts stay null in ``ids`` and ``decoded``; empty texts have no pieces;
characters outside the vocabulary become their UTF-8 bytes; the format writes a space as U+2581, so
that character decodes as a space; repeated rows are encoded alike.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
_CHUNK = re.compile(f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+")
_UNKNOWN, _START = -1, -2
_BATCH_CHARS = 2 << 20
#: Chunks encoded at once, and those remembered from earlier texts. Both bound a task's memory.
_CHUNKS, _REMEMBERED = 35_000, 250_000
_SEPARATOR = 0x110000


class PieceModel:
    """The pieces, ranks and byte fallback of a merge vocabulary, with what has been encoded so far."""

    def __init__(self, path: str):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        size = model.get_piece_size()
        self.names = [model.id_to_piece(i) for i in range(size)]
        plain = [i for i in range(size) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i)
                                                or model.is_unused(i))]
        self.score = {self.names[i]: model.get_score(i) for i in plain}
        self.id_of = {self.names[i]: i for i in plain}
        self.bytes = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)])
        self.byte_of = {int(i): b for b, i in enumerate(self.bytes)}
        self.bytes = self.bytes.tolist()
        if any(SPACE in name.lstrip(SPACE) for name in self.id_of):
            raise ValueError("the vocabulary has pieces that cross a word border")
        # Every occurrence of every piece is held at once, so positions and pieces are narrow numbers.
        self.plain = np.array(sorted(plain, key=lambda i: len(self.names[i])), dtype=np.int32)
        self.lengths = np.array([len(self.names[i]) for i in self.plain], dtype=np.int32)
        self.letters = np.full((len(plain), self.lengths.max()), -1, dtype=np.int64)
        for row, i in enumerate(self.plain):
            self.letters[row, :self.lengths[row]] = [ord(c) for c in self.names[i]]
        self.apart = (np.array([-1]), np.array([False]))
        #: The piece numbers of chunks, and the text of those few whose pieces do not spell the chunk itself.
        self.known: dict[str, bytes] = {}
        self.changed: dict[str, str] = {}

    def merge(self, text: str) -> list[str]:
        """The pieces that merging leaves: best score first, leftmost on ties."""
        parts = list(text)
        while len(parts) > 1:
            best = max(((self.score.get(a + b, -np.inf), -i) for i, (a, b) in enumerate(zip(parts, parts[1:]))))
            if best[0] == -np.inf:
                break
            i = -best[1]
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """For each pair of pieces, whether merging their characters gives back the two."""
        base = len(self.names)
        code = np.where((left < 0) | (right < 0), -1, left.astype(np.int64) * base + right)
        asked, back = np.unique(code, return_inverse=True)
        codes, answers = self.apart
        at = np.minimum(np.searchsorted(codes, asked), len(codes) - 1)
        new = asked[codes[at] != asked]
        if len(new):
            pairs = [(self.names[c // base], self.names[c % base]) for c in new.tolist()]
            told = np.array([self.merge(a + b) == [a, b] for a, b in pairs])
            codes, answers = np.concatenate([codes, new]), np.concatenate([answers, told])
            order = np.argsort(codes)
            codes, answers = self.apart = codes[order], answers[order]
            at = np.searchsorted(codes, asked)
        return (answers[at] | (asked < 0))[back]

    def encode_chunks(self, chunks: list[str]) -> list[bytes]:
        """The piece numbers of every chunk as packed 32-bit numbers; chunks must not be empty."""
        if not chunks:
            return []
        joined = "\n".join(chunks) + "\n"
        letters = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), dtype=np.uint32).astype(np.int64)
        ends = np.cumsum([len(c) + 1 for c in chunks]) - 1
        letters[ends] = _SEPARATOR
        starts = np.concatenate([[0], ends[:-1] + 1])
        begin, end, piece = self._edges(letters, self._suffixes(letters))

        offset = end - np.repeat(starts, ends - starts + 1)[begin]
        # Short chunks allow narrow numbers, which sort in one pass over their digits.
        order = np.argsort(offset.astype(np.uint16) if offset.max() < 1 << 16 else offset, kind="stable")
        begin, end, piece = begin[order], end[order], piece[order]
        steps = np.searchsorted(offset[order], np.arange(1, offset.max() + 2))
        last, came = np.full(len(letters) + 1, _UNKNOWN - 9), np.zeros(len(letters) + 1, dtype=np.int64)
        last[starts] = _START
        # All chunks advance together: by their first character, then their second, and so on.
        for a, b in zip(steps[:-1], steps[1:], strict=True):
            fits = self.stay_apart(last[begin[a:b]], piece[a:b])
            to = end[a:b][fits]
            last[to], came[to] = piece[a:b][fits], begin[a:b][fits]
        return self._spell(chunks, starts, ends, last, came)

    def _suffixes(self, letters: np.ndarray) -> np.ndarray:
        """Positions in the order of the text that follows them, as far as the longest piece reaches."""
        present = np.zeros(_SEPARATOR + 1, dtype=np.int64)
        present[letters] = 1
        code = np.cumsum(present)[letters]
        bits, reach, longest = int(code.max()).bit_length(), 1, self.letters.shape[1]
        key = code
        # As many letters as fit side by side make the first key; each sorting then doubles the reach.
        while (reach + 1) * bits < 64 and reach < longest:
            key = (key << bits) | _later(code, reach)
            reach += 1
        while reach < longest:
            rank = np.unique(key, return_inverse=True)[1] + 1
            key = rank * (len(rank) + 2) + _later(rank, reach)
            reach *= 2
        return np.argsort(key).astype(np.int32)

    def _edges(self, letters: np.ndarray, suffixes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Every occurrence of every piece, and one edge for each character that is no piece."""
        padded = np.concatenate([letters, np.full(self.letters.shape[1], _SEPARATOR)])
        low, high = np.zeros(len(self.plain), dtype=np.int64), np.full(len(self.plain), len(suffixes))
        for depth in range(self.letters.shape[1]):
            on = np.flatnonzero((self.lengths > depth) & (low < high))
            wanted = self.letters[on, depth]
            column = lambda at, depth=depth: padded[suffixes[at] + depth]
            low[on], high[on] = (_bisect(column, wanted, low[on], high[on], side) for side in ("left", "right"))
        found = np.maximum(high - low, 0)
        total = np.cumsum(found)
        begin = suffixes[np.arange(total[-1]) - np.repeat(total - found - low, found)]
        row = np.repeat(np.arange(len(self.plain)), found)
        covered = np.zeros(len(letters), dtype=bool)
        covered[begin[self.lengths[row] == 1]] = True
        lone = np.flatnonzero(~covered & (letters != _SEPARATOR)).astype(np.int32)
        return (np.concatenate([begin, lone]), np.concatenate([begin + self.lengths[row], lone + 1]),
                np.concatenate([self.plain[row], np.full(len(lone), _UNKNOWN, dtype=np.int32)]))

    def _spell(self, chunks: list[str], starts: np.ndarray, ends: np.ndarray, last: np.ndarray,
               came: np.ndarray) -> list[bytes]:
        """Follow the accepted edges back from the end of every chunk."""
        out = []
        last, came = last.tolist(), came.tolist()
        for chunk, start, at in zip(chunks, starts.tolist(), ends.tolist(), strict=True):
            ids = []
            while at > start:
                if last[at] == _UNKNOWN:
                    raw = chunk[at - 1 - start].encode("utf-8", "surrogatepass")
                    ids += [self.bytes[b] for b in reversed(raw)]
                else:
                    ids.append(last[at])
                at = came[at]
            ids.reverse()
            out.append(array("i", ids).tobytes())
        return out

    def encode(self, texts: list[str | None]) -> tuple[list[np.ndarray | None], list[str | None]]:
        """Every text's piece numbers and the text that these spell.

        No piece crosses a word border, so each distinct chunk is encoded and decoded once."""
        split = [_CHUNK.findall(SPACE + t.replace(" ", SPACE)) if t else [] for t in texts]
        asked = set().union(*split)
        if len(self.known) > _REMEMBERED:
            # Words that occur again now are likely to go on doing so.
            self.known = {c: self.known[c] for c in asked.intersection(self.known)}
            self.changed = {c: self.changed[c] for c in asked.intersection(self.changed)}
        new = list(asked.difference(self.known))
        for at in range(0, len(new), _CHUNKS):
            part = new[at:at + _CHUNKS]
            for chunk, coded in zip(part, self.encode_chunks(part), strict=True):
                self.known[chunk], spelled = coded, self.decode(coded)
                if spelled != chunk.replace(SPACE, " "):
                    self.changed[chunk] = spelled
        ids, decoded = [], []
        for text, chunks in zip(texts, split, strict=True):
            ids.append(None if text is None else np.frombuffer(b"".join([self.known[c] for c in chunks]), dtype=np.int32))
            if text and not self.changed.keys().isdisjoint(chunks):
                text = "".join([self.changed.get(c, c) for c in chunks])[1:]
            decoded.append(None if text is None else text.replace(SPACE, " "))
        return ids, decoded

    def decode(self, packed: bytes) -> str:
        """The text of packed piece numbers, with the space that stands before each text's first word."""
        ids = array("i", packed)
        names, byte_of = self.names, self.byte_of
        if byte_of.keys().isdisjoint(ids):
            return "".join([names[i] for i in ids]).replace(SPACE, " ")
        raw = b"".join([bytes([byte_of[i]]) if i in byte_of else names[i].encode() for i in ids])
        return raw.decode("utf-8", "replace").replace(SPACE, " ")


def _later(values: np.ndarray, places: int) -> np.ndarray:
    """The value ``places`` further on, or 0 beyond the end."""
    out = np.zeros_like(values)
    out[:-places] = values[places:]
    return out


def _bisect(column, wanted: np.ndarray, low: np.ndarray, high: np.ndarray, side: str) -> np.ndarray:
    """Binary search of every wanted letter at once, each within its own range of a sorted column."""
    low, high = low.copy(), high.copy()
    while (open_ := low < high).any():
        mid = (low + high) // 2
        seen = column(np.minimum(mid, np.maximum(high - 1, 0)))
        right = open_ & ((seen < wanted) if side == "left" else (seen <= wanted))
        low = np.where(right, mid + 1, low)
        high = np.where(open_ & ~right, mid, high)
    return low


@lru_cache(maxsize=2)
def _model(name: str) -> PieceModel:
    return PieceModel(SparkFiles.get(name))


def encode_documents(docs: DataFrame, model_path: str, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """Every text's piece numbers and the text they decode to.

    ``model_path`` is read by the driver and sent to the executors once. Returns ``<id_col>, ids,
    n_pieces, decoded``, one row per input row.
    """
    spark = docs.sparkSession
    spark.sparkContext.addFile(model_path)
    name = model_path.rstrip("/").rsplit("/", 1)[-1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = _model(name)
        for batch in batches:
            lengths = np.cumsum(pc.utf8_length(batch.column("text")).fill_null(0).to_numpy(zero_copy_only=False))
            parts = np.searchsorted(lengths, np.arange(_BATCH_CHARS, lengths[-1:].sum() + _BATCH_CHARS, _BATCH_CHARS))
            for a, b in zip([0, *parts], [*parts, batch.num_rows], strict=True):
                part = batch.slice(a, b - a)
                if part.num_rows:
                    ids, decoded = model.encode(part.column("text").to_pylist())
                    yield pa.RecordBatch.from_arrays(
                        [part.column("id"), pa.array(ids, pa.list_(pa.int32())),
                         pa.array(decoded, pa.string())],
                        names=["id", "ids", "decoded"])

    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text).alias("text"))
    coded = rows.mapInArrow(run, f"id {kind}, ids array<int>, decoded string")
    return coded.select(F.col("id").alias(id_col), "ids", F.coalesce(F.size("ids"), F.lit(0)).cast("long").alias("n_pieces"),
                        "decoded")
