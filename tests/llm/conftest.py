"""Made-up rows for the training-data operators; all texts are invented for the tests."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def sentence(rng: random.Random, words: int, syllables: str = "ba de ki lo mu na po ra su ti") -> str:
    parts = syllables.split()
    return " ".join("".join(rng.choices(parts, k=rng.randint(1, 3))) for _ in range(words))


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Copies, near copies, shared passages, nulls, empty, blank, very long and repeated texts."""
    rng = random.Random(7)
    passage = sentence(rng, 40)
    base = [sentence(rng, rng.randint(30, 90)) for _ in range(12)]
    texts = [*base, base[3], base[3], base[4].replace(base[4].split()[5], "changed", 1),
             f"{base[5]} {passage}", f"{passage} {base[6]}", f"Start.\n{passage}\t{passage} end", passage,
             None, "", " \n ", "!!! ???", "one", "two words", "é à ü", sentence(rng, 20_000), "na " * 300]
    rows = [(i, t, ["aa", "bb", None][i % 3], ["s1", "s2", None][i % 3], None if t is None else len(t))
            for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[2]], SCHEMA).repartition(3).cache()


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def texts_by_id(odd_docs) -> dict:
    return {row.doc_id: row.text for row in odd_docs.collect()}
