"""Plan checks: what a scan reads, where Python runs, and what rounds shuffle."""

from __future__ import annotations

import datetime as dt

from maillens.operators import bursts, cores
from maillens.operators import pagerank as pr
from maillens.plans import graph_jobs as G
from maillens.plans import raw_jobs


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_graph_plans_have_no_python(spark, small_dir):
    for job in (G.build_edges, G.sender_message_counts, G.top_central_correspondents):
        text = plan_of(job(spark, small_dir))
        assert "ArrowEvalPython" not in text and "BatchEvalPython" not in text


def scanned_columns(text: str) -> str:
    line = next(x for x in text.splitlines() if "FileScan parquet" in x)
    return line.split("FileScan parquet", 1)[1].split("]", 1)[0]


def test_scan_reads_only_needed_columns(spark, small_dir):
    cols = scanned_columns(plan_of(G.build_edges(spark, small_dir)))
    assert "from_list" in cols and "to_list" in cols
    assert "sent_date" not in cols and "message" not in cols
    cols = scanned_columns(plan_of(raw_jobs.extract_headers(spark, small_dir)))
    assert "raw" in cols and "mailbox" not in cols and "envelope" not in cols


def test_parse_uses_one_python_pass(spark, small_dir):
    text = plan_of(raw_jobs.parse_messages(spark, small_dir))
    assert text.count("ArrowEvalPython") <= 2


def test_rounds_do_not_reshuffle_links(spark, small_dir):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        edges = G.edge_file_edges(spark, small_dir)
        graph = pr.prepare_graph(edges)
        one = pr.propagate(graph, pr.initial_ranks(edges))
        two = pr.propagate(graph, pr.propagate(graph, graph.initial_ranks()))
        for ranks in (one, two):
            lines = ranks._jdf.queryExecution().executedPlan().toString().splitlines()
            # The round's join is the first join below the aggregation; its
            # links input must be the cached table read in place.
            join = next(i for i, line in enumerate(lines) if "Join" in line)
            scan = next(i for i in range(join, len(lines)) if "InMemoryTableScan" in lines[i])
            assert not any("Exchange" in line for line in lines[join + 1:scan])
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_rounds_until_convergence_shuffle_numbers(spark, monkeypatch):
    seen, propagate = [], pr.propagate
    monkeypatch.setattr(pr, "propagate", lambda graph, ranks, damping: seen.append(ranks.schema["email"]) or propagate(graph, ranks, damping))
    edges = spark.createDataFrame([("a", "b"), ("b", "a"), ("b", "c")], "src string, dst string")
    found = {r["email"]: r["pagerank"] for r in pr.pagerank_until_converged(edges).collect()}
    assert set(found) == {"a", "b", "c"} and found["a"] == found["c"]
    assert {field.dataType.simpleString() for field in seen} == {"bigint"}


def test_core_groups_broadcast_nothing(spark, monkeypatch):
    plans, stored = [], cores.stored
    monkeypatch.setattr(cores, "stored", lambda df, name: plans.append(plan_of(df)) or stored(df, name))
    edges = spark.createDataFrame([("a", "b"), ("b", "c"), ("c", "a"), ("c", "d")], "src string, dst string")
    plans.append(plan_of(cores.core_groups(edges)))
    assert any("SortMergeJoin" in plan for plan in plans) and not any("Broadcast" in plan for plan in plans)


def test_bursts_join_whole_messages_to_days(spark):
    lemmas = spark.createDataFrame([(1, ["tax"]), (2, ["vote"])], "msg_id long, words array<string>")
    days = spark.createDataFrame([(i, dt.date(2020, 1, i)) for i in (1, 2)], "msg_id long, day date")
    lines = plan_of(bursts.term_bursts(lemmas, days, ["tax", "vote"])).splitlines()
    join = next(i for i, line in enumerate(lines) if "Join" in line)
    assert any("Generate" in line for line in lines[:join]) and not any("Generate" in line for line in lines[join:])
