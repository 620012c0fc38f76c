"""The topic model against a plain computation of the same rounds."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import functions as F

from maillens.operators import topic_model as T


def documents(spark, n, terms, seed=5):
    rng = np.random.default_rng(seed)
    dense = rng.gamma(1.0, size=(n, terms)) * (rng.random((n, terms)) < rng.random((n, 1)))
    dense[0] = 0
    rows = [(i, Vectors.sparse(terms, np.flatnonzero(row).tolist(), row[row > 0].tolist())) for i, row in enumerate(dense)]
    return dense, spark.createDataFrame(rows, ["msg_id", "features"]).repartition(3)


def mix_of(row, topics, steps):
    """The amounts of each topic in one document, and those of its terms."""
    found = np.ones(len(topics))
    for _ in range(steps):
        parts = found[:, None] * topics
        parts *= row / parts.sum(axis=0)
        found = parts.sum(axis=1) + 50 / len(topics)
    return found, parts


def test_rounds_match_a_plain_computation(spark):
    dense, features = documents(spark, 300, 12)
    start = T.fit(features, 12, k=3, max_iter=0).topics
    total = sum(mix_of(row, start, T.FIT_STEPS)[1] for row in dense) + T.TERM_PRIOR
    fitted = T.fit(features, 12, k=3, max_iter=1)
    assert fitted.topics == pytest.approx(total / total.sum(axis=1, keepdims=True), rel=1e-4)
    shares = {(r["msg_id"], r["topic"]): r["share"] for r in T.mixture(fitted, features).collect()}
    assert len(shares) == 900
    for i, row in enumerate(dense):
        found = mix_of(row, fitted.topics, T.MIX_STEPS)[0]
        assert [shares[i, t] for t in range(3)] == pytest.approx(found / found.sum())


def test_a_fit_runs_a_fixed_number_of_small_jobs(spark):
    """Between rounds only the topics are kept: no table of documents is shuffled or stored."""
    _, features = documents(spark, 50, 12)
    features = features.persist()
    features.count()
    context = spark.sparkContext
    context.setJobGroup("topic fit", "count its jobs")
    T.fit(features, 12, k=2, max_iter=4)
    jobs = context.statusTracker().getJobIdsForGroup("topic fit")
    context.setLocalProperty("spark.jobGroup.id", None)
    assert len(jobs) == 4


def test_a_fit_reads_the_vectors_once(spark):
    _, features = documents(spark, 50, 12)
    read = spark.sparkContext.accumulator(0)

    def counted(vector):
        read.add(1)
        return vector

    T.fit(features.select("msg_id", F.udf(counted, VectorUDT())("features").alias("features")), 12, k=2, max_iter=3)
    assert read.value == 50


def test_weights_give_the_model_back(spark):
    model = T.fit(documents(spark, 40, 12)[1], 12, k=4, max_iter=2)
    assert (T.TopicModel.of_weights(model.weights(spark).repartition(3)).topics == model.topics).all()
