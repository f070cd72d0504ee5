"""Near-duplicate documents by circulant MinHash, banding and exact Jaccard verification.

One permutation (a hash) deals a document's shingles to the places of a ring; a second, stored one
gives the places their ranks. Coordinate ``k`` of the signature is the smallest rank among the
document's places after turning the second permutation ``k`` places, so two permutations make all
coordinates, and each shingle reads one contiguous stretch of ranks. Runs of coordinates form bands;
documents that agree in a band are candidates, and every link is confirmed on the full shingle sets.

Equal shingle sets are one node of the graph from the start, so groups of copies cost one row per
task. Bands only gather families: every member of a band's bucket is tied to one anchor, unless
their signatures lie far apart, and tied nodes form a family. Inside a family all full sets are
compared, since a link may join two members that are both unlike the anchor. This is done in blocks
of bounded size, by one matrix product per pair of blocks, and a block reports one tie per node
instead of its pairs. So no link inside a family is lost, and neither copies nor near copies are expanded
into pairs. Two linked documents miss each other only if no chain of ties joins them: when they agree in
no band, or when each bucket they share has an anchor unlike both. The second grows likelier where very
many documents overlap a little, as those drawn from one pool of passages do.

Defined cases: null and empty texts have an empty set and stay alone; fewer words than a shingle
count as one shingle; documents whose id is null take part, and a component is named by its smallest
id that is not null; repeated rows each get a row; an empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.shingles import shingle_sets
from marquee.operators.graph import connected_components
from marquee.session import scratch_path

PLACES = 1 << 20
BANDS, ROWS = 32, 6
SIGNATURE_BITS = 128
BLOCK_SHINGLES, BLOCK_NODES = 1 << 19, 1024
#: Bits that mark the texts of families, and how many of them lie in one row: 16 MB at any input size.
_MARKS, _MARKS_A_ROW = 1 << 27, 1 << 15
_STRETCH = 4096
_CELLS = 1 << 22
_ranks: list[np.ndarray] = []


def ring_ranks() -> np.ndarray:
    """Ranks of the ring's places, row ``p`` holding those of the places from ``p`` on."""
    if not _ranks:
        order = np.random.default_rng(20240229).permutation(PLACES).astype(np.int32)
        ring = np.concatenate([order, order[:BANDS * ROWS]])
        _ranks.append(np.lib.stride_tricks.sliding_window_view(ring, BANDS * ROWS))
    return _ranks[0]


def signature(shingles: np.ndarray) -> np.ndarray:
    """The circulant MinHash signature of a set of shingle hashes."""
    ranks = ring_ranks()
    places = (shingles >> np.uint64(44)).astype(np.int64)
    least = ranks[places[:_STRETCH]].min(axis=0)
    for i in range(_STRETCH, len(places), _STRETCH):
        np.minimum(least, ranks[places[i:i + _STRETCH]].min(axis=0), out=least)
    return least


_FOLD = np.random.default_rng(7).integers(1, 1 << 62, size=(BANDS, ROWS), dtype=np.int64) * 2 + 1


def band_keys(least: np.ndarray) -> np.ndarray:
    """One 64-bit key per band, different for equal contents of different bands."""
    folded = ((least.reshape(BANDS, ROWS).astype(np.int64) + 1) * _FOLD).sum(axis=1)
    return folded ^ (folded >> 29)


def _signed(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, sets, bits, bands = [], [], [], []
        for shingles in shingle_sets((text.as_py() for text in batch.column("_text")), width):
            sizes.append(len(shingles))
            if len(shingles):
                least = signature(shingles)
                sets.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest())
                bits.append(np.packbits(least[:SIGNATURE_BITS] & 1).view(np.int64))
                bands.append(band_keys(least))
            else:
                sets.append(None)
                bits.append(np.zeros(2, dtype=np.int64))
                bands.append(None)
        both = np.array(bits, dtype=np.int64).reshape(-1, 2)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("text_hash"), pa.array(sizes, pa.int64()), pa.array(sets, pa.binary()),
             pa.array(both[:, 0]), pa.array(both[:, 1]), pa.array(bands, pa.list_(pa.int64()))],
            names=["doc_id", "text_hash", "n", "node", "bits0", "bits1", "bands"])


def sign_documents(docs: DataFrame, id_col: str, text: str, width: int) -> DataFrame:
    """Set size, set digest, signature bits and band keys of every document, without its text."""
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.xxhash64(text).alias("text_hash"),
                       F.col(text).alias("_text"))
    return rows.mapInArrow(lambda it: _signed(it, width), (
        "doc_id long, text_hash long, n long, node binary, bits0 long, bits1 long, bands array<long>"))


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the run's shared folder and read back."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def families(nodes: DataFrame, threshold: int) -> DataFrame:
    """``key, family`` for every node that shares a bucket with a node it may resemble.

    Of the signature's 128 bits, two sets with Jaccard ``t`` differ in ``64 * (1 - t)`` on average.
    Nodes are tied up to seven standard deviations above the mean at the threshold.
    """
    t = threshold / 100
    mean = SIGNATURE_BITS * (1 - t) / 2
    most = int(mean + 7 * (mean * (1 + t) / 2) ** 0.5) + 1
    members = nodes.select(F.explode("bands").alias("band"), "key")
    anchors = members.groupBy("band").agg(F.min("key").alias("src"), F.max("key").alias("_last")).where("src != _last")
    ties = members.join(anchors, "band").where("key != src").select("src", F.col("key").alias("dst")).distinct()
    bits = nodes.select("key", "bits0", "bits1")
    near = ties.join(bits.toDF("src", "a0", "a1"), "src").join(bits.toDF("dst", "b0", "b1"), "dst").where(
        F.bit_count(F.col("a0").bitwiseXOR(F.col("b0"))) + F.bit_count(F.col("a1").bitwiseXOR(F.col("b1"))) <= most)
    edges = stored(near.select("src", "dst"), "ties")
    ends = edges.select(F.explode(F.array("src", "dst")).alias("node"))
    return connected_components(ends, edges).toDF("key", "family")


def linked_groups(sets: list[np.ndarray], threshold: int) -> np.ndarray:
    """For each set the first position it is linked with, directly or through others.

    Only shingles found in two sets or more can be shared; they are the columns of a 0/1 matrix
    whose product with itself counts every intersection.
    """
    count = len(sets)
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(count), sizes)
    _, column, seen = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    place = np.where(seen > 1, np.cumsum(seen > 1) - 1, -1)[column]
    shared = np.zeros((count, count), dtype=np.float32)
    order = np.argsort(place, kind="stable")
    columns = int((seen > 1).sum())
    step = max(256, _CELLS // count)
    for low in range(0, columns, step):
        of = order[slice(*np.searchsorted(place, [low, min(low + step, columns)], sorter=order))]
        part = np.zeros((count, step), dtype=np.float32)
        part[owner[of], place[of] - low] = 1
        shared += part @ part.T
    linked = 100 * shared >= threshold * (sizes[:, None] + sizes[None, :] - shared)
    np.fill_diagonal(linked, True)
    label = np.arange(count)
    while True:
        # The smallest label among neighbours, then that label's own label.
        offered = np.array([label[row].min() for row in linked])
        offered = offered[offered]
        if (offered == label).all():
            return label
        label = offered


def _links(table: pa.Table, width: int, threshold: int) -> pa.Table:
    nodes = table.column("node").to_pylist()
    first = {node: i for i, node in reversed(list(enumerate(nodes)))}
    rows = sorted(first.values())
    texts = table.column("text").take(pa.array(rows)).to_pylist()
    label = linked_groups(list(shingle_sets(texts, width)), threshold)
    ties = [(nodes[rows[a]], nodes[rows[i]]) for i, a in enumerate(label) if a != i]
    return pa.table({"src": pa.array([a for a, _ in ties], pa.binary()), "dst": pa.array([b for _, b in ties], pa.binary())})


def possible_members(rows: DataFrame, members: DataFrame) -> DataFrame:
    """The ``rows`` whose ``_hash`` has the mark of some member's ``text_hash``: all members and few others.

    The marks are a broadcast table of fixed size. So texts outside the families are left out before the
    join that moves texts, and where very many members fill the marks, that join still picks the right ones.
    """
    def place(hashed: str) -> tuple[Column, Column]:
        mark = F.pmod(F.col(hashed), F.lit(_MARKS))
        return F.floor(mark / _MARKS_A_ROW).alias("_part"), mark % _MARKS_A_ROW

    part, bit = place("text_hash")
    marks = members.groupBy(part).agg(F.bitmap_construct_agg(bit).alias("_marks"))
    part, bit = place("_hash")
    byte = F.conv(F.hex(F.substring("_marks", F.floor(bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return rows.withColumn("_part", part).join(F.broadcast(marks), "_part").where(
        F.getbit(byte, (bit % 8).cast("int")) == 1).select(*rows.columns)


def family_links(nodes: DataFrame, labels: DataFrame, docs: DataFrame, id_col: str, text: str, width: int,
                 threshold: int) -> DataFrame:
    """Ties ``src, dst`` that join exactly the nodes linked inside their families.

    A family is dealt into blocks by its shingles and nodes; each pair of blocks is one group.
    """
    sizes = labels.join(nodes.select("key", "n"), "key").groupBy("family").agg(
        F.ceil(F.greatest(F.sum("n") / BLOCK_SHINGLES, F.count(F.lit(1)) / BLOCK_NODES)).alias("blocks"))
    placed = stored(nodes.join(labels, "key").join(sizes, "family").select(
        "node", "family", "blocks", F.pmod(F.xxhash64("node"), "blocks").alias("block"), "first.doc_id", "first.text_hash"),
        "placed")
    source = docs.select(F.col(id_col).cast("long").alias("_id"), F.xxhash64(text).alias("_hash"), F.col(text).alias("text"))
    texts = placed.join(possible_members(source, placed), F.col("text_hash").eqNullSafe(F.col("_hash")) & F.col("doc_id").eqNullSafe(F.col("_id")))
    other = texts.withColumn("_other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    pairs = other.select("family", F.least("block", "_other").alias("low"), F.greatest("block", "_other").alias("high"),
                         "node", "text")
    return pairs.groupBy("family", "low", "high").applyInArrow(
        lambda table: _links(table, width, threshold), "src binary, dst binary")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text: str = "text", width: int = 5,
                    threshold: int = 80) -> DataFrame:
    """Every document's component of near-duplicates.

    Documents are linked when their sets of ``width``-word shingles have a Jaccard similarity of at
    least ``threshold`` percent. Returns ``doc_id, n_shingles, component_id, kept, text_hash``;
    ``kept`` marks the document that names its component.
    """
    signed = stored(sign_documents(docs, id_col, text, width), "signatures")
    # A node is a distinct set; its key, part of the digest, only serves to gather families.
    nodes = stored(signed.where("n > 0").groupBy("node", "n", "bits0", "bits1", "bands").agg(
        F.min(F.struct("doc_id", "text_hash")).alias("first"), F.min("doc_id").alias("least")).withColumn(
        "key", F.xxhash64("node")), "nodes")
    labels = stored(families(nodes, threshold), "families")
    links = stored(family_links(nodes, labels, docs, id_col, text, width, threshold), "links")
    ends = links.select(F.explode(F.array("src", "dst")).alias("node"))
    joined = connected_components(ends, links)
    # Nodes without a link name their own component.
    named = nodes.select("node", "least").join(joined, "node", "left").withColumn(
        "component", F.coalesce("component", "node"))
    least = named.groupBy("component").agg(F.min("least").alias("component_id"))
    of_node = named.join(least, "component").select("node", "component_id")
    return signed.join(of_node, "node", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"),
        F.coalesce(F.col("doc_id") == F.coalesce("component_id", "doc_id"), F.lit(False)).alias("kept"), "text_hash")


def distinct_documents(docs: DataFrame, id_col: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """One document of each component, with the columns of ``docs``.

    Documents whose id is null are told apart by their texts, and one row stays where rows repeat.
    """
    found = near_duplicates(docs, id_col, text, **options)
    # The smallest text hash settles which row stays when an id repeats or is null.
    chosen = found.groupBy(F.when(F.col("n_shingles") > 0, F.col("component_id")).alias("_c"),
                           F.when((F.col("n_shingles") == 0) | F.col("component_id").isNull(), F.struct(
                               "doc_id", "text_hash")).alias("_own")).agg(
        F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash")).alias("_k"))
    # A struct of both is one key that is never null, so rows joined on it lie together for the last step too.
    keys = chosen.select(F.struct("_k.doc_id", "_k.text_hash").alias("_key")).distinct()
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row"),
                       F.struct(F.col(id_col).cast("long").alias("doc_id"), F.xxhash64(text).alias("text_hash")).alias("_key"))
    return rows.join(keys, "_key", "left_semi").dropDuplicates(["_key"]).select("_row.*")
