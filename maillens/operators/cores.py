"""Tightly knit core groups of a network: k-cores and their connected parts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from maillens.operators.components import connected_components
from maillens.operators.graph import endpoints
from maillens.session import stored


def core_numbers(links: DataFrame) -> DataFrame:
    """``(email, core)``: the largest k for which an address is in the k-core.

    ``links`` holds ``(email, neighbour)`` both ways, without repeats.  Every
    address starts with its number of neighbours.  In each round it takes the
    largest k such that k neighbours still have at least k, until nothing moves.
    Neighbours are counted by value first, so a hot address is combined before
    the shuffle.  Joins are never broadcast, as each round would collect its table
    on the driver.
    """
    cores = stored(links.groupBy("email").agg(F.count("*").alias("core")), "cores")
    total = None
    while True:
        state = cores.agg(F.sum("core")).first()[0]
        if state == total:  # values only ever fall
            return cores
        total = state
        near = links.join(cores.select(F.col("email").alias("neighbour"), F.col("core").alias("theirs")).hint("merge"), "neighbour").join(
            cores.hint("merge"), "email")
        counts = near.groupBy("email", F.least("theirs", "core").alias("value")).agg(F.count("*").alias("n"))
        having = F.sum("n").over(Window.partitionBy("email").orderBy(F.desc("value")))
        cores = stored(counts.withColumn("having", having).groupBy("email").agg(
            F.max(F.least("value", "having")).alias("core")), "cores")


def core_groups(edges: DataFrame) -> DataFrame:
    """``(email, core, core_group)`` of every address on an edge ``(src, dst)``.

    ``core_group`` is the smallest address that can be reached without leaving
    the k-core of the address's own core number k.  Direction, repeats and
    self-loops do not matter.

    The groups of all k are found together by halving the range of k.  Within a
    range, the upper half is a graph of its own.  For the lower half its connected
    parts shrink to one node each.  So each link takes part once per halving, and
    the number of rounds grows with the logarithm of the largest k.
    """
    links = stored(edges.where("src != dst").select(F.explode(F.array(
        F.struct(F.col("src").alias("email"), F.col("dst").alias("neighbour")),
        F.struct(F.col("dst").alias("email"), F.col("src").alias("neighbour")))).alias("way")).select("way.*").distinct(), "links")
    cores = core_numbers(links)
    other = cores.select(F.col("email").alias("neighbour"), F.col("core").alias("theirs"))
    # A link belongs to all k-cores up to the smaller number of its ends.
    ties = links.where("email < neighbour").join(cores.hint("merge"), "email").join(other.hint("merge"), "neighbour").select(
        F.lit(1).alias("low"), F.col("email").alias("a"), F.col("neighbour").alias("b"), F.least("core", "theirs").alias("core"))
    members = cores.select(F.lit(1).alias("low"), F.col("email").alias("node"), "email", "core")
    width = 1 << (cores.agg(F.max("core")).first()[0] or 0).bit_length()
    while width:
        width //= 2
        # Ranges [low, low + 2 * width); without width, all links of a range join its groups.
        upper = F.col("core") >= F.col("low") + width
        ties, members = stored(ties, "ties"), stored(members, "members")
        joined = connected_components(ties.where(upper).select(F.struct("low", F.col("a").alias("name")).alias("a"),
                                                               F.struct("low", F.col("b").alias("name")).alias("b")))
        roots = joined.select(F.col("node.low").alias("low"), F.col("node.name").alias("node"), F.col("root.name").alias("root"))
        if not width:
            members = members.join(roots.hint("merge"), ["low", "node"], "left").withColumn("node", F.coalesce("root", "node"))
            break

        def shrink(table: DataFrame, column: str) -> DataFrame:
            moved = table.join(roots.withColumnRenamed("node", column).hint("merge"), ["low", column], "left")
            return moved.withColumn(column, F.coalesce("root", column)).drop("root")

        raised = F.col("low") + width
        ties = ties.where(upper).withColumn("low", raised).unionByName(
            shrink(shrink(ties.where(~upper), "a"), "b").where("a != b"))
        members = members.where(upper).withColumn("low", raised).unionByName(shrink(members.where(~upper), "node"))
    found = members.select("email", F.col("core").cast("int").alias("core"), F.col("node").alias("core_group"))
    return endpoints(edges).join(found.hint("merge"), "email", "left").select(
        "email", F.coalesce("core", F.lit(0)).alias("core"), F.coalesce("core_group", "email").alias("core_group"))
