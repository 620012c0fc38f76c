"""Ranked search against scoring every document; all texts are made up."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from maillens.llm import ranked_search as S
from tests.llm.conftest import sentence


def terms(text: str | None) -> list[str]:
    return re.findall(r"[^\W_]+", (text or "").lower(), re.ASCII)


def expected(docs: list[tuple], queries: list[tuple], top: int) -> set[tuple]:
    counted = [(i, Counter(terms(text)), len(terms(text))) for i, text in docs]
    n, size = sum(c[2] > 0 for c in counted), sum(c[2] for c in counted)
    df = Counter(t for _, c, _ in counted for t in c)
    out = set()
    for key, query in queries:
        scores = []
        for i, counts, length in counted:
            m = 25 + 75 * length * n // size
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10 ** 9 * counts[t] // (1000 * counts[t] + 8 * m))
                        for t in terms(query) if counts[t])
            if score > 0:
                scores.append((-score, i))
        out |= {(key, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:top], 1)}
    return out


@pytest.fixture(scope="module")
def texts() -> list[tuple]:
    rng = random.Random(9)
    base = [sentence(rng, rng.randint(1, 80), "ba de ki lo") for _ in range(300)]
    return list(enumerate([*base, *base[:40], None, "", "...", base[3].upper(), "Na-ki_lo 12"]))


@pytest.mark.parametrize("shard_bytes, first_read, query_bytes", [(1 << 24, 64, 1 << 22), (2000, 1, 300)])
def test_same_as_scoring_every_document(spark, texts, monkeypatch, shard_bytes, first_read, query_bytes):
    for name, value in (("SHARD_BYTES", shard_bytes), ("SLICE_BYTES", min(shard_bytes, 1 << 20)), ("FIRST_READ", first_read), ("QUERY_BYTES", query_bytes)):
        monkeypatch.setattr(S, name, value)
    queries = [(f"q{i}", text) for i, text in texts[::23]] + [("none", None), ("rare", "zz 12"), ("twice", "ba ba ki")]
    found = S.rank_documents(spark.createDataFrame(texts, "doc_id long, text string").repartition(4),
                             spark.createDataFrame(queries, "item_id string, text string"), top=7)
    assert {tuple(row) for row in found.collect()} == expected(texts, queries, 7)


def test_reading_stops_before_the_ends_of_the_lists():
    gain = np.array([900, 800, *range(300, 0, -1)] * 2)
    doc = np.array([0, 1, *range(2, 302)] * 2)
    reads = []

    class Watched(np.ndarray):
        def __getitem__(self, key):
            reads.append(np.size(key))
            return np.asarray(self)[key]

    ids = np.arange(302)
    best, scores = S.best_of_lists(np.array([0, 302]), np.array([302, 604]), np.array([1, 1]), doc.view(Watched), gain, ids, 2)
    assert best.tolist() == [0, 1] and scores.tolist() == [1800, 1600] and sum(reads) < len(doc)


def test_odd_rows(spark, odd_docs, no_docs):
    queries = odd_docs.selectExpr("doc_id as item_id", "text")
    found = S.rank_documents(odd_docs.withColumnRenamed("lang", "a.b").withColumnRenamed("source", "score"), queries)
    assert found.groupBy("item_id", "rank").count().where("count > 1").count() == 0
    assert S.rank_documents(no_docs, queries).count() == S.rank_documents(odd_docs, no_docs, query_id_col="doc_id").count() == 0
    nameless = spark.createDataFrame([(None, "ba"), (5, "ba"), (6, "ki")], "doc_id long, text string")
    asked = spark.createDataFrame([(None, "ba")], "item_id long, text string")
    assert [tuple(r)[:3] for r in S.rank_documents(nameless, asked).orderBy("rank").collect()] == [(None, 1, 5), (None, 2, None)]
