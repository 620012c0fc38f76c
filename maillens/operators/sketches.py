"""Bounded-memory estimates: distinct counts, heavy hitters, quantiles.

* Distinct addresses: HyperLogLog++ (``approx_count_distinct``).
* Heavy senders: a Misra-Gries summary with ``k`` counters per partition,
  built batch by batch in Arrow (memory stays at ``k`` counters plus one
  batch), then the partition summaries are summed by a distributed
  aggregation.  Every estimate is at most ``N / (k + 1)`` below the exact
  count, the mergeable-summary bound.
* Message length quantiles: Greenwald-Khanna style ``percentile_approx``.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct(values: DataFrame, column: str, rsd: float = 0.01) -> DataFrame:
    """One row ``approx_distinct`` (double) estimating distinct ``column`` values."""
    return values.agg(F.approx_count_distinct(column, rsd).cast("double").alias("approx_distinct"))


def _misra_gries(batches: Iterator[pd.DataFrame], k: int) -> Iterator[pd.DataFrame]:
    counters = pd.Series(dtype="int64")
    seen = 0
    for batch in batches:
        keys = batch["key"]
        seen += len(keys)
        counters = counters.add(keys.value_counts(), fill_value=0)
        if len(counters) > k:
            cut = counters.nlargest(k + 1).iloc[-1]
            counters = counters[counters > cut] - cut
    out = pd.DataFrame({"key": counters.index.astype(str),
                        "count": counters.values.astype("int64")})
    out = pd.concat([out, pd.DataFrame({"key": [None], "count": [seen]})], ignore_index=True)
    yield out


def heavy_hitters(keys: DataFrame, column: str, share: float = 0.01,
                  k: int | None = None) -> DataFrame:
    """Keys whose share of rows may reach ``share``, with estimated counts.

    Returns ``key, est_count, total``.  With ``k`` counters the estimate is
    at most ``total / (k + 1)`` below the exact count and never above it.  A
    key is reported when its estimate reaches ``share * total`` minus that
    error, so every key at or above ``share`` is found; with
    ``k >= 4 / share``, as by default, nothing under half of ``share`` is reported.
    """
    k = max(2000, math.ceil(4 / share)) if k is None else k
    if k < 1:
        raise ValueError("k must be positive")
    summaries = keys.select(F.col(column).cast("string").alias("key")).mapInPandas(
        lambda it: _misra_gries(it, k), "key string, count long")
    # At most k + 1 rows per input partition survive the summaries.
    merged = summaries.groupBy("key").agg(F.sum("count").alias("est")).persist()
    total_row = merged.where(F.col("key").isNull()).first()
    total = int(total_row["est"]) if total_row and total_row["est"] is not None else 0
    floor = share * total - total / (k + 1)
    return (merged.where(F.col("key").isNotNull() & (F.col("est") >= F.lit(floor)))
            .select("key", F.col("est").cast("double").alias("est_count"),
                    F.lit(total).cast("long").alias("total")))


def approx_quantiles(values: DataFrame, column: str, probabilities=(0.5, 0.9, 0.99),
                     accuracy: int = 10000) -> DataFrame:
    """``q, value`` rows from one approximate-percentile pass."""
    probs = list(probabilities)
    row = values.agg(F.percentile_approx(column, probs, accuracy).alias("v"))
    return row.select(F.posexplode("v").alias("i", "value")).select(
        F.element_at(F.array(*[F.lit(float(p)) for p in probs]), F.col("i") + 1).alias("q"),
        F.col("value").cast("double").alias("value"))
