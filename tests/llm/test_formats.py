"""Exact round trips of chat rendering and piece encoding, and nearest vectors by brute force. Made-up inputs."""

from __future__ import annotations

import os
import random
import tracemalloc

import numpy as np
import sentencepiece
from pyspark.sql import functions as F

from marquee.llm.chat import format_conversations, loss_text
from marquee.llm.neighbours import nearest_neighbours
from marquee.llm.pieces import PieceModel, encode_documents


def test_conversations_read_back_exactly(spark):
    rng = random.Random(1)
    parts = ["\\", "###", "</turn>", "\n", "a", "$1", "#", ": ", "é", "\U0001F600"]
    rows = [(i // 3, i % 3, rng.choice(["user", "assistant", "a:b%\n<", None]), "".join(rng.choices(parts, k=rng.randrange(12))))
            for i in range(600)] + [(None, 0, "assistant", None), (7, None, None, "tail\\"), (8, 1, "user", "same"), (8, 1, "user", "same")]
    out = format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    got = {r.conv_id: r for r in out.withColumn("loss", loss_text(F.col("formatted"), F.col("loss_spans"))).collect()}
    for conv in {r[0] for r in rows}:
        turns = sorted((r for r in rows if r[0] == conv), key=lambda r: (r[1] is not None, r[1] or 0, r[2] or "", r[3] or ""))
        assert [(t.role, t.text) for t in got[conv].turns] == [(r[2] or "", r[3] or "") for r in turns]
        assert got[conv].exact
        assert got[conv].loss == "".join(r[3] or "" for r in turns if r[2] == "assistant")


def test_pieces_equal_the_model_library_and_decode_back(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    rng = random.Random(3)
    texts = ["", " ", "two  spaces ", "日本語 \U0001F600 tab\tx\n\n", "a" * 5000, "\x00", "<s> <0x41>"] + [
        "".join(rng.choices("abehinorst  \n.é1", k=60)) for _ in range(300)]
    rows = [(i, t, [0]) for i, t in enumerate(texts)] + [(-1, None, [1])]
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    got = {r.doc_id: r for r in encode_documents(spark.createDataFrame(rows, "doc_id long, text string, ids array<int>"), path).collect()}
    assert got[-1].ids is None and got[-1].decoded is None
    for i, t in enumerate(texts):
        assert got[i].ids == model.encode(t)
        assert got[i].decoded == t


def test_neighbours_reach_the_recall_of_brute_force(spark):
    rng = np.random.default_rng(0)
    x = rng.standard_normal((1500, 24)).astype(np.float32)
    x[700:900] = x[700]
    rows = [(i, v.tolist(), 0) for i, v in enumerate(x)] + [(5000, None, 0), (5020, [0.0] * 24, 0), (5040, [float("nan")] * 24, 0), (5060, [None] * 24, 0)]
    out = nearest_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<float>, rank int"), F.col("vec_id") % 20 == 0).collect()
    scores = x.astype(float) @ x.astype(float).T
    found = 0
    for q in range(0, 1500, 20):
        order = [i for i in np.lexsort((np.arange(1500), -scores[q].round(9))) if i != q][:20]
        mine = sorted((r for r in out if r.query_id == q), key=lambda r: r.rank)
        assert [r.rank for r in mine] == list(range(1, 21))
        assert all(abs(r.score - scores[q, r.vec_id]) < 1e-9 for r in mine)
        found += len({r.vec_id for r in mine} & set(order))
    assert found >= 0.95 * 75 * 20
    assert {r.query_id for r in out} == set(range(0, 1500, 20))


def test_new_words_are_encoded_in_bounded_numbers(monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model, library, sizes = PieceModel(path), sentencepiece.SentencePieceProcessor(model_file=path), []
    whole = model.encode_chunks
    monkeypatch.setattr("marquee.llm.pieces._CHUNKS", 70)
    monkeypatch.setattr("marquee.llm.pieces._REMEMBERED", 100)
    monkeypatch.setattr(model, "encode_chunks", lambda chunks: sizes.append(len(chunks)) or whole(chunks))
    texts = [" ".join(f"word{i * j}" for i in range(60)) for j in range(1, 8)]
    for part in (texts, texts[:3], texts[2:]):
        ids, decoded = model.encode(part)
        assert decoded == part
        assert [i.tolist() for i in ids] == [library.encode(text) for text in part]
    assert max(sizes) <= 70
    assert len(model.known) <= 100 + len({w for t in texts for w in t.split()})


def test_many_new_words_are_encoded_in_little_memory():
    model = PieceModel(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    rng = random.Random(5)
    text = " ".join("".join(rng.choices("aeioubdklmnrst", k=9)) for _ in range(50_000))
    tracemalloc.start()
    try:
        assert model.encode([text])[1] == [text]
        assert tracemalloc.get_traced_memory()[1] < 100 << 20
    finally:
        tracemalloc.stop()
