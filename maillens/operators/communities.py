"""Communities of correspondents by label propagation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from maillens.operators.graph import endpoints
from maillens.session import ensure_checkpoint_dir


def correspondent_communities(edges: DataFrame, rounds: int = 10) -> DataFrame:
    """``(email, community)``: groups that write mostly among themselves.

    The weight between two addresses is the number of edges between them,
    either way; self-loops weigh nothing.  Every address starts with itself as
    label.  In each round all addresses at once take the label with the most
    support: the weight to neighbours holding it and, for their own label, the
    weight of their heaviest neighbour as well.  Ties go to the smallest label.

    A round is one join of neighbours with labels and one sum per (address,
    label), which combines a hot address's neighbours before the shuffle.
    Lineage is cut after each round.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    pairs = (edges.where("src != dst").groupBy(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b"))
             .agg(F.count("*").alias("weight")))
    ways = F.explode(F.array(F.struct(F.col("a").alias("email"), F.col("b").alias("neighbour")),
                             F.struct(F.col("b").alias("email"), F.col("a").alias("neighbour"))))
    links = pairs.select(ways.alias("way"), "weight").select("way.*", "weight").checkpoint()
    labels = links.groupBy("email").agg(F.max("weight").alias("inertia")).select(
        "email", F.col("email").alias("label"), "inertia").checkpoint()
    for _ in range(rounds):
        heard = links.join(labels.select(F.col("email").alias("neighbour"), "label"), "neighbour").select(
            "email", "label", "weight", F.lit(0).cast("long").alias("inertia"))
        own = labels.select("email", "label", F.col("inertia").alias("weight"), "inertia")
        support = heard.union(own).groupBy("email", "label").agg(
            F.sum("weight").alias("support"), F.max("inertia").alias("inertia"))
        best = F.min(F.struct((-F.col("support")).alias("order"), "label"))
        labels = support.groupBy("email").agg(best["label"].alias("label"), F.max("inertia").alias("inertia")).checkpoint()
    return endpoints(edges).join(labels, "email", "left").select(
        "email", F.coalesce("label", "email").alias("community"))
