"""Graph and export jobs over an archive folder.

Each function takes a session and the folder holding the archive's tables
and returns a DataFrame.  The parsed export has no row id, so every job that
needs one numbers it in stored order first (``numbered_export``).
"""

from __future__ import annotations

import secrets
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from maillens.functions.dates import header_instant
from maillens.functions.pseudonyms import replace_addresses
from maillens.functions.text import is_non_blank
from maillens.operators import communities, cores, graph, news, pagerank as pr, rows, sketches
from maillens.session import scratch_path
from maillens.sources import tables, token_ledger


def numbered_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The parsed export with ``msg_id`` 0 .. n-1 in stored order."""
    return rows.number_in_stored_order(tables.mail_export(spark, data_dir), "msg_id")


def export_edges(spark: SparkSession, data_dir: str, with_ids: bool = True) -> DataFrame:
    """Edges of the parsed export: ``(msg_id, src, dst)``, or ``(src, dst)``.

    Without ids the export is not numbered, which saves the count pass and
    the offset join; graph results that carry no message id use that form.
    """
    if with_ids:
        return graph.build_edges_from_export(numbered_export(spark, data_dir))
    msgs = graph.export_addresses(tables.mail_export(spark, data_dir))
    return graph.build_edges(msgs, id_cols=())


def _edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return export_edges(spark, data_dir, with_ids=False)


def edge_file_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(src, dst)`` pairs of a stored edge list, compared exactly."""
    return tables.edge_file(spark, data_dir).select(
        F.col("from_addr").alias("src"), F.col("to_addr").alias("dst"))


def number_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return numbered_export(spark, data_dir)


def addressed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.addressed_messages(numbered_export(spark, data_dir)).select(
        "msg_id", "from_list", "to_list")


def first_sender(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.addressed_messages(numbered_export(spark, data_dir)).select(
        "msg_id", graph.first_sender().alias("sender"))


def explode_recipients(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.explode_recipients(graph.addressed_messages(numbered_export(spark, data_dir)))


def message_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """Message texts for topic modelling: rows with non-empty text."""
    msgs = numbered_export(spark, data_dir)
    return msgs.where(F.col("message").isNotNull() & (F.col("message") != "")).select(
        "msg_id", "message")


def build_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return export_edges(spark, data_dir)


def build_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.build_nodes(_edges(spark, data_dir))


def distinct_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.distinct_edges(_edges(spark, data_dir))


def sender_adjacency(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.adjacency(_edges(spark, data_dir))


def initial_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.initial_ranks(_edges(spark, data_dir))


def rank_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    edges = _edges(spark, data_dir)
    return graph.rank_contributions(graph.adjacency(edges), graph.initial_ranks(edges))


def update_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    edges = _edges(spark, data_dir)
    contribs = graph.rank_contributions(graph.adjacency(edges), graph.initial_ranks(edges))
    return graph.update_ranks(contribs)


def pagerank_scores(spark: SparkSession, data_dir: str, iterations: int = 20) -> DataFrame:
    return pr.pagerank(edge_file_edges(spark, data_dir), iterations=iterations)


def top_central_correspondents(spark: SparkSession, data_dir: str,
                               iterations: int = 20, n: int = 100) -> DataFrame:
    """The ``n`` most central correspondents of the parsed export."""
    edges = _edges(spark, data_dir)
    return pr.top_ranks(pr.pagerank(edges, iterations=iterations), n)


def pagerank_until_converged(spark: SparkSession, data_dir: str) -> DataFrame:
    return pr.pagerank_until_converged(edge_file_edges(spark, data_dir))


def pagerank_resume_after_stop(spark: SparkSession, data_dir: str,
                               iterations: int = 20, first_run_rounds: int = 7) -> DataFrame:
    """A time-boxed first run stops after some rounds; the second run resumes.

    Both runs share one state folder below the session's shared folder; the
    result equals an unbroken run.
    """
    edges = edge_file_edges(spark, data_dir)
    state = scratch_path(spark, "pagerank-state")
    first = pr.pagerank_resumable(edges, state, iterations=iterations,
                                  max_rounds_this_run=first_run_rounds)
    if first is not None and first_run_rounds < iterations:
        raise RuntimeError("the time-boxed run should have stopped early")
    return pr.pagerank_resumable(edges, state, iterations=iterations)


def weighted_edge_list(spark: SparkSession, data_dir: str) -> DataFrame:
    edges = _edges(spark, data_dir)
    return graph.weighted_edges(edges, graph.build_nodes(edges))


def address_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    edges = _edges(spark, data_dir)
    return graph.address_degrees(edges)


def reciprocal_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.reciprocal_pairs(_edges(spark, data_dir))


def sender_message_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    msgs = graph.export_addresses(tables.mail_export(spark, data_dir))
    return graph.sender_message_counts(msgs, graph.build_edges(msgs, id_cols=()))


def central_correspondent_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 100 by PageRank with messages sent and distinct correspondents."""
    msgs = graph.export_addresses(tables.mail_export(spark, data_dir))
    edges = graph.build_edges(msgs, id_cols=()).persist()
    top = pr.top_ranks(pr.pagerank(edges), 100)
    counts = graph.sender_message_counts(msgs, edges).select(
        F.col("sender").alias("email"), "messages")
    degrees = graph.address_degrees(edges)
    # ``top`` has at most 100 rows: the lookups below join against it.
    return (top.join(counts, "email", "left").join(degrees, "email", "left")
            .select("position", "email", "pagerank",
                    F.coalesce("messages", F.lit(0)).cast("long").alias("messages"),
                    F.coalesce("in_degree", F.lit(0)).cast("long").alias("in_degree"),
                    F.coalesce("out_degree", F.lit(0)).cast("long").alias("out_degree")))


def monthly_message_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages and distinct senders per UTC month of the export's dates."""
    return graph.monthly_volume(tables.mail_export(spark, data_dir),
                                spark.conf.get("spark.sql.session.timeZone"))


def sender_activity_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last dated message of each sender in the export."""
    return graph.sender_activity_span(tables.mail_export(spark, data_dir))


def address_case_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.address_case_variants(tables.mail_export(spark, data_dir))


def correspondent_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """The community of every address of the export's graph."""
    return communities.correspondent_communities(_edges(spark, data_dir))


def duplicate_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export rows equal in all four columns, with copies and first id."""
    msgs = numbered_export(spark, data_dir)
    cols = ["sent_date", "from_list", "to_list", "message"]
    grouped = msgs.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"),
                                      F.min("msg_id").alias("first_msg_id"))
    return grouped.where(F.col("copies") >= 2).select("first_msg_id", *cols, "copies")


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return rows.column_profile(tables.mail_export(spark, data_dir))


def preview_rows(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    return rows.preview(numbered_export(spark, data_dir), n, ["msg_id"])


def approx_distinct_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    edges = _edges(spark, data_dir)
    ends = edges.select(F.explode(F.array("src", "dst")).alias("email"))
    return sketches.approx_distinct(ends, "email")


def approx_top_senders(spark: SparkSession, data_dir: str, share: float = 0.01) -> DataFrame:
    senders = graph.message_senders(tables.mail_export(spark, data_dir), id_cols=())
    return sketches.heavy_hitters(senders, "sender", share=share).select(
        F.col("key").alias("sender"), F.col("est_count").alias("est_messages"))


def approx_message_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    msgs = tables.mail_export(spark, data_dir).where(F.col("message").isNotNull())
    lengths = msgs.select(F.length("message").alias("length"))
    return sketches.approx_quantiles(lengths, "length", (0.5, 0.9, 0.99)).select(
        "q", F.col("value").alias("length"))


def sender_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(msg_id, sender)`` of addressed export rows with a non-blank sender."""
    return graph.message_senders(numbered_export(spark, data_dir)).where(
        is_non_blank("sender"))


def core_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """How deep each address sits in the mail network, and the core group around it."""
    return cores.core_groups(_edges(spark, data_dir))


# Those who knew the news, and from when.
NEWS_ORIGINS = ("ravel.ostrander@halvorsen-group.example", "press@halvorsen-group.example", "tvelloc@mailhub.example")
NEWS_START = "2015-06-01 00:00:00+00:00"


def news_reach(spark: SparkSession, data_dir: str, origins: Sequence[str] = NEWS_ORIGINS, start: str = NEWS_START) -> DataFrame:
    """Whom news could have reached from each origin, how early and through whom."""
    messages = tables.mail_export(spark, data_dir).withColumn("sent", header_instant("sent_date"))
    return news.news_reach(graph.build_edges(graph.export_addresses(messages), id_cols=("sent",)), origins, start)


def pseudonymous_export(spark: SparkSession, data_dir: str, secret: str | None = None) -> DataFrame:
    """The numbered export with a pseudonym for every address.

    The same ``secret`` gives the same pseudonyms; without one, a new secret is
    drawn and forgotten.
    """
    key = secret or secrets.token_hex(32)
    return numbered_export(spark, data_dir).select("msg_id", "sent_date", *[
        replace_addresses(name, key).alias(name) for name in ("from_list", "to_list", "message")])


def token_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily token totals of the document store, from a new ledger of its change feed."""
    ledger = scratch_path(spark, "token-ledger")
    token_ledger.take_changes(spark, ledger, tables.read_table(spark, data_dir, "document_changes"))
    return token_ledger.daily_totals(spark, ledger)
