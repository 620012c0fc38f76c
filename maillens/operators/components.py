"""Connected components of a link table, as repeated Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from maillens.session import ensure_checkpoint_dir


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for each node of ``links``; root is its component's smallest node.

    ``links`` has two columns of one orderable type; direction, repeats and
    self-links do not matter, and links with a null are ignored.  Each round
    ties every node's larger neighbours, then its smaller ones, to the smallest
    node next to it, until each component is a star around its smallest node.
    The number of rounds grows with the logarithm of the longest chain.  Rounds
    are cut by reliable checkpoints, so a lost executor repeats one round only.
    Joins are never broadcast, as each round would collect its table on the driver.
    """
    ensure_checkpoint_dir(links.sparkSession)
    a, b = links.columns
    links = links.where(F.col(a) != F.col(b)).select(
        F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct().checkpoint()
    state = _summary(links)
    while True:
        links = _tie_smaller(_tie_larger(links)).checkpoint()
        before, state = state, _summary(links)
        if state == before:
            break
    return links.select(F.col("high").alias("node"), F.col("low").alias("root")).union(
        links.select("low", "low").distinct())


def _summary(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low")),
                           F.sum(F.xxhash64("high", "low") % 1_000_003)).first())


def _tie_larger(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node among it and its neighbours."""
    both = links.union(links.select("low", "high")).toDF("node", "other")
    least = both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("least"))
    return (both.where("other > node").join(least.hint("merge"), "node")
            .select(F.col("other").alias("high"), F.col("least").alias("low")).distinct())


def _tie_smaller(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("high").agg(F.min("low").alias("least"))
    moved = links.join(least.hint("merge"), "high").where("low != least").select("low", "least")
    return moved.union(least.select("high", "least")).toDF("high", "low").distinct()
