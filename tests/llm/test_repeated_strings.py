"""Removal of repeated byte strings against a comparison of all strings; all texts are made up."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from maillens.llm import repeated_strings as R
from tests.llm.conftest import sentence


def expected(texts: list[str | None], length: int) -> list[tuple[int, int, int, bytes]]:
    data = [(text or "").encode() for text in texts]
    found = Counter(d[i:i + length] for d in data for i in range(len(d) - length + 1))
    out = []
    for d in data:
        gone = [False] * len(d)
        for i in range(len(d) - length + 1):
            if found[d[i:i + length]] > 1:
                gone[i:i + length] = [True] * length
        runs = sum(now and not before for before, now in zip([False, *gone], gone))
        out.append((len(d), sum(gone), runs, bytes(b for b, g in zip(d, gone) if not g)))
    return out


@pytest.mark.parametrize("length", [200, 40, 8])
def test_same_as_comparing_all_strings(spark, length):
    rng = random.Random(length)
    passage, other = sentence(rng, 60), sentence(rng, 50)
    base = [sentence(rng, rng.randint(10, 120)) for _ in range(10)]
    texts = [*base, base[1], base[1] + "x", f"{base[2]} {passage} {base[3]}", f"é{passage}", passage[7:], None, "", " ", "a" * 700,
             "ab" * 150, f"{other}|{other}", *[base[4][:200] + str(i) + base[4][200:] for i in range(30)]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in R.remove_repeated_strings(docs, length=length).collect()}
    assert [got[i] for i in range(len(texts))] == expected(texts, length)


def test_long_text_is_read_in_parts(spark, monkeypatch):
    monkeypatch.setattr(R, "SLICE_BYTES", 1000)
    monkeypatch.setattr(R, "PIECES_AT_ONCE", 5)
    rng = random.Random(3)
    long, passage = sentence(rng, 2000), sentence(rng, 90)
    texts = [f"{long[:4000]}{passage}{long[4000:]}{passage}", passage[20:], long[900:1300]]
    batches = spark.createDataFrame(list(enumerate(texts)), "id long, text string").toArrow().to_batches()
    found = [p for batch in batches for data, bounds, ids, offsets in R._parts(batch, 200) for p in zip(
        *R._pieces(data, bounds, 200)[1:], strict=True)]
    assert sum(strings for _, _, strings in found) == sum(len(t) - 199 for t in texts)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: bytes(r.kept) for r in R.remove_repeated_strings(docs).collect()}
    assert [got[i] for i in range(3)] == [e[3] for e in expected(texts, 200)]


def test_columns_give_shared_strings():
    columns = R.Columns(6)
    left = np.array([0, 1, 0, 2])
    columns.append([b"abcdef", b"bcde"], left[:2])
    columns.append([b"xbcdyf", b"cdef"], left[2:])
    runs = {(int(p), int(f), int(n)) for piece, first, count in R.shared_strings(columns, left, left + [6, 4, 6, 4], 3)
            for p, f, n in zip(piece, first, count, strict=True)}
    assert runs == {(0, 1, 3), (1, 1, 2), (2, 1, 1), (3, 2, 2)}


def test_odd_rows(spark, odd_docs, no_docs):
    named = odd_docs.withColumnRenamed("source", "a.b").withColumnRenamed("lang", "kept")
    rows = R.remove_repeated_strings(named).collect()
    assert len(rows) == odd_docs.count() and set(rows[0].asDict()) == {"doc_id", "a.b", "n_chars", "n_bytes", "n_removed", "n_spans", "kept"}
    assert R.remove_repeated_strings(no_docs).count() == 0
    nameless = spark.createDataFrame([(None, "a" * 300), (None, "a" * 300)], "doc_id long, text string")
    assert [r.n_removed for r in R.remove_repeated_strings(nameless).collect()] == [0, 0]
