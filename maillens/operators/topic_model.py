"""Latent Dirichlet allocation, fitted by expectation-maximisation.

Each round reads the documents once.  Under the current topics every document
finds its own mix of topics, and with it how much of each of its terms belongs
to each topic.  Summed over all documents, these amounts give the next topics.
Nothing else is kept from round to round, so besides the documents a fit needs
one number per topic and term, however many documents there are.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# What a topic has of each term before any document is read.
TERM_PRIOR = 0.1
# Steps by which a document's mix is found, in a round of the fit and for good.
FIT_STEPS, MIX_STEPS = 8, 100
# Documents that are worked on together.
BLOCK = 128


@dataclass(frozen=True)
class TopicModel:
    """``topics`` has a row for each topic: the probability of each term."""

    topics: np.ndarray

    @property
    def document_prior(self) -> float:
        """What a document has of each topic before any of its terms is read."""
        return 50 / len(self.topics)

    def weights(self, spark: SparkSession) -> DataFrame:
        """``(topic, term_id, weight)`` of every topic and term."""
        k, terms = self.topics.shape
        return spark.createDataFrame(pa.table({
            "topic": np.repeat(np.arange(k, dtype=np.int32), terms), "term_id": np.tile(np.arange(terms, dtype=np.int32), k),
            "weight": self.topics.ravel()}))

    @classmethod
    def of_weights(cls, weights: DataFrame) -> TopicModel:
        """The model whose ``weights`` these are."""
        found = weights.orderBy("topic", "term_id").toArrow()
        return cls(found["weight"].to_numpy().reshape(found["topic"][-1].as_py() + 1, -1))


def _blocks(batch: pa.RecordBatch, n_terms: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Rows of the batch with their term ids and weights, documents of like length together.

    Shorter documents are filled up with weights of zero for a term that is none.
    """
    ids, weights = (batch.column(name).flatten().to_numpy(zero_copy_only=False) for name in ("ids", "weights"))
    sizes = batch.column("ids").value_lengths().to_numpy(zero_copy_only=False)
    starts = np.cumsum(sizes) - sizes
    order = np.argsort(sizes, kind="stable")
    for at in range(0, len(order), BLOCK):
        rows = order[at:at + BLOCK]
        place = np.arange(sizes[rows].max())
        real = place < sizes[rows, None]
        terms, amounts = np.full(real.shape, n_terms), np.zeros(real.shape, weights.dtype)
        taken = (starts[rows, None] + place)[real]
        terms[real], amounts[real] = ids[taken], weights[taken]
        yield rows, terms, amounts


def _mix(chance: np.ndarray, amounts: np.ndarray, prior: float, steps: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """How much of each document belongs to each topic, from the chances of its terms.

    Also the mix and the amount of each term over its chance that led there.
    """
    found = np.ones((len(chance), chance.shape[2]), chance.dtype)
    for _ in range(steps):
        mix = found
        ratio = amounts / (chance @ mix[:, :, None])[:, :, 0]
        found = mix * (ratio[:, None, :] @ chance)[:, 0] + chance.dtype.type(prior)
    return found, mix, ratio


def _with_terms(features: DataFrame, keep: Sequence[str] = (), kind: str = "double") -> DataFrame:
    """``keep`` and the ids and weights of the terms in the sparse vectors ``features``."""
    vector = F.unwrap_udt("features")
    return features.select(*keep, vector["indices"].alias("ids"), vector["values"].cast(f"array<{kind}>").alias("weights"))


def _packed(features: DataFrame, n_terms: int) -> DataFrame:
    """The documents in blocks: how many a row holds, and the term ids and weights of all of them."""
    kind = np.min_scalar_type(n_terms)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(len(rows), terms.astype(kind).tobytes(), amounts.tobytes()) for rows, terms, amounts in _blocks(batch, n_terms)]
            if found:
                yield pa.record_batch([pa.array(column) for column in zip(*found, strict=True)], names=["docs", "ids", "weights"])

    return _with_terms(features, kind="float").mapInArrow(pack, "docs long, ids binary, weights binary")


def fit(features: DataFrame, n_terms: int, k: int = 20, max_iter: int = 20, seed: int = 123) -> TopicModel:
    """``k`` topics of the documents whose term weights are the sparse vectors ``features``.

    The vectors are read once; the rounds work on blocks of documents, which are kept until the end.
    """
    if k < 2:
        raise ValueError("the topic count must exceed 1")
    context, kind = features.sparkSession.sparkContext, np.min_scalar_type(n_terms)
    docs = _packed(features, n_terms).rdd.map(tuple).persist(StorageLevel.MEMORY_AND_DISK)
    start = np.random.default_rng(seed).gamma(1.0, size=(k, n_terms)) + TERM_PRIOR
    model = TopicModel(start / start.sum(axis=1, keepdims=True))
    for _ in range(max_iter):
        shared = context.broadcast(model)

        def amounts(blocks: Iterator[tuple[int, bytes, bytes]]) -> Iterator[np.ndarray]:
            topics, prior = shared.value.topics, shared.value.document_prior
            chances = np.vstack([topics.T, np.ones(k)]).astype(np.float32)
            total = np.zeros((k, n_terms + 1))
            for size, ids, weights in blocks:
                terms = np.frombuffer(ids, kind).reshape(size, -1).astype(np.intp)
                _, mix, ratio = _mix(chances[terms], np.frombuffer(weights, np.float32).reshape(terms.shape), prior, FIT_STEPS)
                spread = np.zeros((size, n_terms + 1), np.float32)
                np.put_along_axis(spread, terms, ratio, axis=1)
                total += mix.T @ spread
            yield total[:, :-1] * topics

        total = docs.mapPartitions(amounts).treeReduce(np.add)
        found = total + TERM_PRIOR
        model = TopicModel(found / found.sum(axis=1, keepdims=True))
        shared.unpersist()
    docs.unpersist()
    return model


def mixture(model: TopicModel, features: DataFrame, keep: Sequence[str] = ("msg_id",)) -> DataFrame:
    """``keep``, ``topic`` and ``share``: the mix of topics of each document.

    A document without any term has equal shares.
    """
    shared = features.sparkSession.sparkContext.broadcast(model)

    def shares(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        topics, prior = shared.value.topics, shared.value.document_prior
        k, n_terms = topics.shape
        chances = np.vstack([topics.T, np.ones(k)])
        for batch in batches:
            out = np.empty((batch.num_rows, k))
            for rows, terms, weights in _blocks(batch, n_terms):
                found = _mix(chances[terms], weights, prior, MIX_STEPS)[0]
                out[rows] = found / found.sum(axis=1, keepdims=True)
            # Sums may differ in their last digits with the documents beside them; equal documents get equal shares.
            found = pa.FixedSizeListArray.from_arrays(pa.array(out.round(12).ravel()), k).cast(pa.list_(pa.float64()))
            yield pa.record_batch([*(batch.column(name) for name in keep), found], names=[*keep, "shares"])

    kept = ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in features.select(*keep).schema)
    mixed = _with_terms(features, keep).mapInArrow(shares, f"{kept}, shares array<double>")
    return mixed.select(*keep, F.posexplode("shares").alias("topic", "share"))
