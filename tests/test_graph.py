"""Graph operators and PageRank: worked cases, laws and DuckDB oracles."""

from __future__ import annotations

import pytest
from compare import assert_same, duck
from pyspark.sql import functions as F

from maillens.operators import graph, pagerank as pr
from maillens.plans import graph_jobs as G
from maillens.plans import graph_sql as S


def edges_of(spark, pairs):
    return spark.createDataFrame(pairs, "src string, dst string")


def ranks_of(df):
    return {r["email"]: round(r["pagerank"], 6) for r in df.collect()}


PR_EDGES = [("a", "b"), ("a", "b"), ("a", "c"), ("b", "c"), ("c", "a"), ("c", "e"), ("d", "c")]


def test_edges_and_nodes_worked_case(spark):
    msgs = spark.createDataFrame([
        (0, "A@x,z@x", "b@x,b@x,C@x"),
        (1, "a@x", "B@x,b@x"),
        (2, None, "b@x"),
        (3, "d@x", ""),
        (4, "c@x", "c@x"),
    ], "msg_id long, from_list string, to_list string")
    edges = graph.build_edges_from_export(msgs)
    got = sorted(tuple(r) for r in edges.collect())
    assert got == [(0, "a@x", "b@x"), (0, "a@x", "c@x"), (1, "a@x", "b@x"), (1, "a@x", "b@x"),
                   (4, "c@x", "c@x")]
    nodes = sorted(tuple(r) for r in graph.build_nodes(edges).collect())
    assert nodes == [(0, "a@x"), (1, "b@x"), (2, "c@x")]


@pytest.mark.parametrize("rounds, expected", [
    (0, {"a": 1.0, "b": 1.0, "c": 1.0, "d": 1.0}),
    (1, {"a": 0.575, "b": 0.575, "c": 2.275, "e": 0.575}),
    (2, {"a": 1.116875, "b": 0.394375, "c": 0.883125, "e": 1.116875}),
    (20, {"a": 0.402549, "b": 0.321118, "c": 0.594114, "e": 0.402549}),
])
def test_pagerank_worked_case(spark, rounds, expected):
    assert ranks_of(pr.pagerank(edges_of(spark, PR_EDGES), iterations=rounds)) == expected


def test_pagerank_chain_empties(spark):
    chain = edges_of(spark, [("a", "b"), ("b", "c")])
    assert set(ranks_of(pr.pagerank(chain, iterations=1))) == {"b", "c"}
    assert set(ranks_of(pr.pagerank(chain, iterations=2))) == {"c"}
    assert ranks_of(pr.pagerank(chain, iterations=3)) == {}


def test_pagerank_hot_sender_split_matches(spark, small_dir):
    edges = G.edge_file_edges(spark, small_dir)
    plain = ranks_of(pr.pagerank(edges, iterations=6))
    split = ranks_of(pr.pagerank(edges, iterations=6, chunk=3))
    assert plain == split
    assert min(plain.values()) >= 0.15


def test_pagerank_ignores_repeats_and_partitioning(spark, small_dir):
    edges = G.edge_file_edges(spark, small_dir)
    once = ranks_of(pr.pagerank(edges, iterations=5))
    twice = ranks_of(pr.pagerank(edges.unionByName(edges).repartition(7), iterations=5))
    assert once == twice


def test_pagerank_until_converged_stops(spark):
    out = pr.pagerank_until_converged(edges_of(spark, [("a", "b"), ("b", "a")]))
    rows = out.collect()
    assert {r["email"] for r in rows} == {"a", "b"}
    assert all(r["rounds"] == 1 for r in rows)


def test_pagerank_resume_equals_unbroken(spark, small_dir, tmp_path):
    edges = G.edge_file_edges(spark, small_dir)
    state = str(tmp_path / "state")
    assert pr.pagerank_resumable(edges, state, iterations=6, max_rounds_this_run=4) is None
    assert pr.last_saved_round(spark, state) == 4
    resumed = ranks_of(pr.pagerank_resumable(edges, state, iterations=6))
    assert resumed == ranks_of(pr.pagerank(edges, iterations=6))


def test_top_ranks_order(spark):
    ranks = spark.createDataFrame([("b", 1.0), ("a", 1.0), ("c", 2.0)], "email string, pagerank double")
    got = [tuple(r) for r in pr.top_ranks(ranks, 2).collect()]
    assert got == [(1, "c", 2.0), (2, "a", 1.0)]


ORACLES = [
    ("number_messages", S.NUMBERED_EXPORT_SQL),
    ("message_content", S.MESSAGE_CONTENT_SQL),
    ("addressed_messages", S.ADDRESSED_MESSAGES_SQL),
    ("first_sender", S.FIRST_SENDER_SQL),
    ("explode_recipients", S.EXPLODED_RECIPIENTS_SQL),
    ("build_edges", S.EXPORT_EDGES_SQL),
    ("build_nodes", S.NODES_SQL),
    ("distinct_edges", S.DISTINCT_EDGES_SQL),
    ("sender_adjacency", S.SENDER_ADJACENCY_SQL),
    ("initial_ranks", S.INITIAL_RANKS_SQL),
    ("rank_contributions", S.RANK_CONTRIBUTIONS_SQL),
    ("update_ranks", S.ONE_ROUND_RANKS_SQL),
    ("pagerank_scores", S.EDGE_FILE_PAGERANK_SQL),
    ("top_central_correspondents", S.TOP_CENTRAL_SQL),
    ("weighted_edge_list", S.WEIGHTED_EDGES_SQL),
    ("address_degrees", S.ADDRESS_DEGREES_SQL),
    ("reciprocal_pairs", S.RECIPROCAL_PAIRS_SQL),
    ("sender_message_counts", S.SENDER_MESSAGE_COUNTS_SQL),
    ("monthly_message_volume", S.MONTHLY_VOLUME_SQL),
    ("sender_activity_span", S.SENDER_ACTIVITY_SQL),
    ("central_correspondent_profile", S.CENTRAL_PROFILE_SQL),
    ("address_case_variants", S.CASE_VARIANTS_SQL),
    ("duplicate_messages", S.DUPLICATE_MESSAGES_SQL),
    ("column_profile", S.COLUMN_PROFILE_SQL),
    ("preview_rows", S.PREVIEW_ROWS_SQL),
]


@pytest.mark.parametrize("name, sql", ORACLES, ids=[o[0] for o in ORACLES])
def test_graph_jobs_match_sql(spark, small_dir, name, sql):
    assert_same(getattr(G, name)(spark, small_dir), duck(small_dir), sql)


@pytest.mark.parametrize("name", ["build_edges", "sender_message_counts", "address_case_variants",
                                  "duplicate_messages", "top_central_correspondents",
                                  "monthly_message_volume", "sender_activity_span"])
def test_graph_jobs_on_odd_rows(spark, odd_dir, name):
    sql = dict(ORACLES)[name]
    assert_same(getattr(G, name)(spark, odd_dir), duck(odd_dir), sql)


def test_nodes_are_edge_endpoints(spark, small_dir):
    edges = G.export_edges(spark, small_dir)
    nodes = {r["email"] for r in graph.build_nodes(edges).collect()}
    ends = {x for r in edges.collect() for x in (r["src"], r["dst"])}
    assert nodes == ends
    ids = sorted(r["node_id"] for r in graph.build_nodes(edges).collect())
    assert ids == list(range(len(ids)))


def test_sketches_bounds(spark, small_dir):
    exact = {r["sender"]: r["messages"] for r in G.sender_message_counts(spark, small_dir).collect()}
    n = sum(exact.values())
    est = {r["sender"]: r["est_messages"] for r in G.approx_top_senders(spark, small_dir).collect()}
    for s, c in exact.items():
        if c >= 0.01 * n:
            assert s in est
    for s, e in est.items():
        assert exact[s] >= 0.005 * n
        assert abs(e - exact[s]) <= 0.001 * n
    nodes = G.build_nodes(spark, small_dir).count()
    approx = G.approx_distinct_addresses(spark, small_dir).first()["approx_distinct"]
    assert abs(approx - nodes) <= 0.05 * nodes
    lengths = sorted(len(r["message"]) for r in spark.read.parquet(
        f"{small_dir}/mail_export.parquet").where(F.col("message").isNotNull()).collect())
    for r in G.approx_message_length_quantiles(spark, small_dir).collect():
        rank = lengths.index(r["length"]) + 1 if r["length"] in lengths else None
        assert rank is not None
        hi = max(i + 1 for i, v in enumerate(lengths) if v == r["length"])
        target = r["q"] * len(lengths)
        assert min(abs(rank - target), abs(hi - target)) <= 0.01 * len(lengths) or rank <= target <= hi


def test_contributions_of_a_hot_sender_are_split(spark):
    """One sender with most edges must not end in one task."""
    hot = spark.range(60_000).select(F.lit("hot@x").alias("src"), F.concat(F.col("id"), F.lit("@some-long-host-name.example")).alias("dst"),
                                     F.lit(60_000).alias("out_degree"))
    rest = spark.range(20_000).select(F.concat(F.col("id"), F.lit("@y")).alias("src"), F.lit("b@x").alias("dst"), F.lit(1).alias("out_degree"))
    settings = {"spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20KB", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20KB",
                "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        links = hot.union(rest).repartition(16)
        shares = graph.rank_contributions(links, graph.initial_ranks(links))
        # The recipients are asked for too, or they would not be shuffled.
        sizes = [r["n"] for r in shares.groupBy(F.spark_partition_id()).agg(F.count("*").alias("n"), F.max("dst")).collect()]
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert sum(sizes) == 80_000 and max(sizes) < 40_000
