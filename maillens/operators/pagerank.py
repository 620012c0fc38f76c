"""PageRank over an edge list, as an iterated DataFrame join and aggregation.

The variant is the archive tool's: ranks start at 1.0 for every sender; each
round an address receiving contributions gets ``(1 - d) + d * sum(rank /
out_degree)``; an address receiving nothing loses its rank and stops
contributing; ranks are not normalised and rank reaching a sink is lost.

Plan shape per round:

* ``links`` (distinct edges with out-degree) is hash-partitioned once by
  ``(src, salt)``, persisted and materialised before any round is planned,
  so rounds never shuffle the edges again.
* A sender with more than ``chunk`` out-edges is split over
  ``ceil(out_degree / chunk)`` salts, spread by a hash of the recipient, so
  no task holds more than ``chunk`` edges of one sender.  Its rank row is
  copied to each of its salts through a broadcast table of hot senders; that
  table has at most ``2 * |E| / chunk`` rows, a bound that holds at any scale.
* Ranks are repartitioned to the same ``(email, salt)`` partitioning, the
  join runs without an exchange on the edge side, and contributions are
  summed per recipient with map-side partial aggregation.
* Lineage is cut every ``checkpoint_every`` rounds with a reliable
  checkpoint in the session's checkpoint folder.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark import StorageLevel

from maillens.operators.graph import adjacency, distinct_edges, endpoints, initial_ranks
from maillens.session import ensure_checkpoint_dir, join_path
from maillens.sources import fs

DEFAULT_CHUNK = 1_000_000


@dataclass
class RankGraph:
    """Edges laid out for repeated rank propagation."""

    links: DataFrame             # src, salt, dst, out_degree
    hot_salts: DataFrame | None  # src, salt of senders split over several salts
    partitions: int

    def unpersist(self) -> None:
        self.links.unpersist()

    def initial_ranks(self) -> DataFrame:
        """Rank 1.0 for every sender, read from the persisted links."""
        return (self.links.select(F.col("src").alias("email")).distinct()
                .select("email", F.lit(1.0).alias("pagerank")))


def prepare_graph(edges: DataFrame, chunk: int = DEFAULT_CHUNK,
                  partitions: int | None = None) -> RankGraph:
    """Lay out distinct edges for PageRank (see the module notes).

    The hot senders (more than ``chunk`` distinct recipients) are listed
    once on the driver: there are at most ``|E| / chunk`` of them.  Without
    any, links are partitioned by ``src`` alone and each round's ranks,
    which come out of the aggregation partitioned by address, meet them with
    no further exchange.
    """
    spark = edges.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    adj = adjacency(edges)
    n_salts = F.greatest(F.lit(1), F.ceil(F.col("out_degree") / F.lit(chunk))).cast("long")
    salted = adj.withColumn("salt", F.pmod(F.xxhash64("dst"), n_salts).cast("int"))
    hot_rows = (salted.where(F.col("out_degree") > chunk)
                .select("src", "out_degree").distinct().collect())
    if not hot_rows:
        links = salted.repartition(n, "src")
        hot = None
    else:
        links = salted.repartition(n, "src", "salt")
        pairs = [(r["src"], s) for r in hot_rows for s in range(-(-r["out_degree"] // chunk))]
        hot = spark.createDataFrame(pairs, f"src {edges.schema['src'].dataType.simpleString()}, salt int")
    links = links.select("src", "salt", "dst", "out_degree").persist(StorageLevel.MEMORY_AND_DISK)
    # Fill the cache now: a cached plan reports its hash partitioning only
    # once it has run, and every round planned before that would shuffle the
    # links again instead of reading them in place.
    links.count()
    return RankGraph(links=links, hot_salts=hot, partitions=n)


def propagate(graph: RankGraph, ranks: DataFrame, damping: float = 0.85) -> DataFrame:
    """One round: contributions along every link, summed per recipient."""
    links = graph.links
    # Hash the ranks side within each partition: the links stay where they
    # are, and no size estimate can turn the join into a broadcast of links.
    ranks = ranks.hint("shuffle_hash")
    if graph.hot_salts is None:
        contribs = links.join(ranks, links["src"] == ranks["email"])
    else:
        # Copy each hot sender's rank to its salts and align with the links.
        hot = F.broadcast(graph.hot_salts.withColumnRenamed("src", "email"))
        spread = (ranks.join(hot, "email", "left")
                  .select("email", F.coalesce("salt", F.lit(0)).alias("salt"), "pagerank")
                  .repartition(graph.partitions, "email", "salt")
                  .hint("shuffle_hash"))
        contribs = links.join(
            spread, (links["src"] == spread["email"]) & (links["salt"] == spread["salt"]))
    return contribs.groupBy(links["dst"].alias("email")).agg(
        (F.lit(1.0 - damping)
         + F.lit(damping) * F.sum(F.col("pagerank") / links["out_degree"])).alias("pagerank"))


def pagerank(edges: DataFrame, iterations: int = 20, damping: float = 0.85,
             checkpoint_every: int = 5, chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """Ranks ``(email, pagerank)`` after a fixed number of rounds.

    ``edges`` needs ``src`` and ``dst``; repeated rows change nothing.  Zero
    rounds gives the starting ranks.
    """
    if iterations < 0:
        raise ValueError("iterations must be non-negative")
    if checkpoint_every < 1:
        raise ValueError("checkpoint_every must be at least 1")
    ensure_checkpoint_dir(edges.sparkSession)
    graph = prepare_graph(edges, chunk=chunk)
    ranks = graph.initial_ranks()
    for i in range(1, iterations + 1):
        ranks = propagate(graph, ranks, damping)
        if i % checkpoint_every == 0 and i < iterations:
            ranks = ranks.checkpoint()
    return ranks


def pagerank_until_converged(edges: DataFrame, tolerance: float = 1e-6,
                             max_rounds: int = 100, damping: float = 0.85,
                             chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """Iterate until the largest rank change is at most ``tolerance``.

    The change after round i compares rounds i and i-1 over every address
    ranked in either (a missing rank counts as 0).  Each round is
    checkpointed, because its change is needed on the driver anyway.  Output
    rows carry ``rounds``, the number of rounds run.

    Addresses are numbered first: up to ``max_rounds`` rounds then shuffle a
    number for each instead of its text.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    nodes = endpoints(edges).select("email", F.monotonically_increasing_id().alias("id")).checkpoint()
    ends = distinct_edges(edges).join(nodes.toDF("src", "src_id"), "src").join(nodes.toDF("dst", "dst_id"), "dst", "left")
    graph = prepare_graph(ends.select(F.col("src_id").alias("src"), F.col("dst_id").alias("dst")), chunk=chunk)
    ranks = graph.initial_ranks().checkpoint()
    rounds = 0
    while rounds < max_rounds:
        nxt = propagate(graph, ranks, damping).checkpoint()
        rounds += 1
        prev = ranks.withColumnRenamed("pagerank", "prev")
        change = (nxt.join(prev, "email", "full_outer")
                  .select(F.max(F.abs(F.coalesce("pagerank", F.lit(0.0))
                                      - F.coalesce("prev", F.lit(0.0)))).alias("d"))
                  .first()["d"])
        ranks = nxt
        if change is None or change <= tolerance:
            break
    return ranks.withColumnRenamed("email", "id").join(nodes, "id", "left").select(
        "email", "pagerank", F.lit(rounds).cast("int").alias("rounds"))


def _round_dir(state_dir: str, i: int) -> str:
    return join_path(state_dir, f"round={i:06d}")


def last_saved_round(spark: SparkSession, state_dir: str) -> int | None:
    """The latest round whose ranks were written completely, if any."""
    done = []
    for name in fs.list_names(spark, state_dir):
        if name.startswith("round=") and fs.exists(
                spark, join_path(state_dir, name, "_SUCCESS")):
            done.append(int(name.split("=", 1)[1]))
    return max(done) if done else None


def pagerank_resumable(edges: DataFrame, state_dir: str, iterations: int = 20,
                       damping: float = 0.85, chunk: int = DEFAULT_CHUNK,
                       max_rounds_this_run: int | None = None) -> DataFrame | None:
    """PageRank that saves ranks after every round and resumes after a stop.

    Round ``i`` is written to ``state_dir/round=i``; the writer's success
    marker makes a round count as done, so a round cut short is redone and
    none is applied twice.  A new start with the same arguments continues
    from the last completed round.  ``max_rounds_this_run`` bounds the work of
    one call (a time-boxed run); the call then returns ``None`` if rounds are
    left.  The finished ranks are returned as read from the last round.
    """
    spark = edges.sparkSession
    start = last_saved_round(spark, state_dir)
    if start is not None and start > iterations:
        raise ValueError(f"{state_dir} holds round {start}, beyond {iterations}")
    if start is None:
        initial_ranks(edges).write.mode("overwrite").parquet(_round_dir(state_dir, 0))
        start = 0
    graph = None
    done_now = 0
    current = start
    while current < iterations:
        if max_rounds_this_run is not None and done_now >= max_rounds_this_run:
            return None
        if graph is None:
            graph = prepare_graph(edges, chunk=chunk)
        ranks = spark.read.parquet(_round_dir(state_dir, current))
        propagate(graph, ranks, damping).write.mode("overwrite").parquet(
            _round_dir(state_dir, current + 1))
        current += 1
        done_now += 1
    if graph is not None:
        graph.unpersist()
    return spark.read.parquet(_round_dir(state_dir, iterations))


def top_ranks(ranks: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` best ranks: rank rounded to 9 places descending, then address.

    A top-k (``TakeOrderedAndProject``), then 1-based positions over the at
    most ``n`` kept rows.
    """
    order = [F.desc(F.round("pagerank", 9)), F.asc("email")]
    top = ranks.orderBy(*order).limit(n)
    return (top.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("int"))
            .select("position", "email", "pagerank"))
