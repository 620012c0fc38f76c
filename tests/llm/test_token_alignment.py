"""Alignment of two tokenizers against a plain walk over their tokens; all texts are made up."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict
from functools import reduce
from hashlib import sha256

import pytest
from maillens.llm import token_alignment as T
from tests.llm.conftest import sentence

FOLDER = os.environ.get("TOKENIZER_DIR", "")
FILES = [os.path.join(FOLDER, T.BYTE_VOCABULARY), os.path.join(FOLDER, T.PIECE_VOCABULARY)]
pytestmark = pytest.mark.skipif(not os.path.exists(FILES[0]), reason="TOKENIZER_DIR names no folder of tokenizers")


@pytest.fixture(scope="module")
def tokenizers() -> T.Tokenizers:
    return T.load_tokenizers(*(open(name, "rb").read() for name in FILES))


def expected(texts: list[str | None], tok: T.Tokenizers) -> list[tuple]:
    out, linked, held = [], [], Counter()
    for text in texts:
        a = tok.patient.encode(" " + (text or ""), add_special_tokens=False).ids if text else []
        b = tok.b.encode(text) if text else []
        if b"".join(tok.b_bytes[i] for i in b) != (" " + (text or "")).encode():
            a, b = [], []
        ends = [[0], [0]]
        for side, ids, size in ((0, a, tok.a_size), (1, b, tok.b_size)):
            for i in ids:
                ends[side].append(ends[side][-1] + int(size[i]))
        links = [(x, y) for i, x in enumerate(a) for j, y in enumerate(b)
                 if max(ends[0][i], ends[1][j]) < min(ends[0][i + 1], ends[1][j + 1])] if len(a) < 400 else None
        groups, last = [], (0, 0)
        where = {end: j for j, end in enumerate(ends[1])}
        for i, end in enumerate(ends[0][1:], 1):
            if end in where:
                groups.append(",".join(map(str, a[last[0]:i])) + "|" + ",".join(map(str, b[last[1]:where[end]])))
                last = i, where[end]
        out.append([len(a), len(b), len(groups), sha256(";".join(groups).encode()).hexdigest() if groups else ""])
        linked.append(links)
        held.update(set(links or []))
    most = defaultdict(int)
    for (x, _), n in held.items():
        most[x] = max(most[x], n)
    return [(*row, len(links), sum(held[p] == most[p[0]] for p in links), sum(held[p] for p in links)) if links is not None else tuple(row)
            for row, links in zip(out, linked, strict=True)]


def measured(docs) -> dict:
    return {r.doc_id: (r.n_a, r.n_b, r.n_groups, r.groups_sha256, r.n_links, r.n_best, r.count_sum)
            for r in T.align_documents(docs, *FILES).collect()}


def test_same_as_walking_over_the_tokens(spark, tokenizers):
    rng = random.Random(5)
    texts = [*[sentence(rng, 40) for _ in range(8)], None, "", " ", "  two  blanks ", "line\n  next\n", "tab\t\tx \n", "a▁b", "naïve café 漢字 😀",
             "<|endoftext|> <s>", "x  y  z", "n0 123 4,567.89!", "\x1c y\x00", "a" * 50, sentence(rng, 3) + "\n\n \n" + sentence(rng, 3)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    got = measured(docs)
    assert [got[i] for i in range(len(texts))] == expected(texts, tokenizers)


def test_long_texts_go_through_fragments(spark, tokenizers, monkeypatch):
    rng = random.Random(6)
    texts = [sentence(rng, 60), "  x\n " * 30, "y" * 150, "a▁b " * 30, "short"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    whole = measured(docs)
    monkeypatch.setattr(T, "CHUNK_CHARS", 7)
    monkeypatch.setattr(T, "FAN_IN", 3)
    assert measured(docs) == whole
    assert whole[3][:4] == (0, 0, 0, "")


def test_fragments_compose_in_any_order(tokenizers):
    aligner, rng = T.Aligner(tokenizers), random.Random(7)
    text = " " + sentence(rng, 30) + "\n  end  "
    whole = aligner.align([T.STRETCH.findall(text)])[0]
    for _ in range(20):
        cuts = sorted({0, len(text), *(rng.randrange(len(text)) for _ in range(6))})
        parts = [aligner.chunk(text[i:j]) for i, j in zip(cuts[:-1], cuts[1:])]
        left = aligner.finish(reduce(aligner.compose, parts))
        right = aligner.finish(reduce(lambda a, b: aligner.compose(b, a), reversed(parts)))
        assert left.groups == right.groups == whole.groups
        assert left.links.tolist() == right.links.tolist() == whole.links.tolist()


def test_very_long_blanks(spark, tokenizers):
    docs = spark.createDataFrame([(1, " " * 1_000_000 + "x")], "doc_id long, text string")
    assert [measured(docs)[1][:4]] == [row[:4] for row in expected([" " * 1_000_000 + "x"], tokenizers)]


def test_odd_rows(odd_docs, no_docs):
    assert T.align_documents(odd_docs.withColumnRenamed("lang", "a.b").withColumnRenamed("source", "n_a"), *FILES).count() == odd_docs.count()
    assert T.align_documents(no_docs, *FILES).count() == 0
