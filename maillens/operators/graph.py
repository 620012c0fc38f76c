"""The who-writes-to-whom graph of an archive.

Messages come in two shapes: the parsed export, whose address lists are
comma-joined strings, and parsed raw mail, whose address lists are arrays.
``export_addresses`` turns the first into the second, and every graph
operator works on arrays.  Building edges is a narrow ``explode``; all
counting uses hash aggregation with map-side partial aggregation, so a hot
sender or recipient is combined before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from maillens.session import ensure_checkpoint_dir
from maillens.functions.dates import sent_instant, utc_month
from maillens.functions.text import is_non_blank
from maillens.operators.rows import with_row_index


def _present(c: Column) -> Column:
    return c.isNotNull() & (c != "")


def split_list(c: Column) -> Column:
    """A comma-joined address list as an array; null or '' gives []."""
    return F.when(_present(c), F.split(c, ",", -1)).otherwise(F.array().cast("array<string>"))


def export_addresses(messages: DataFrame) -> DataFrame:
    """Add ``from_addrs`` and ``to_addrs`` arrays to export rows."""
    return (messages.withColumn("from_addrs", split_list(F.col("from_list")))
            .withColumn("to_addrs", split_list(F.col("to_list"))))


def addressed_messages(messages: DataFrame) -> DataFrame:
    """Export rows naming both a sender and a recipient (a blank counts)."""
    return messages.where(_present(F.col("from_list")) & _present(F.col("to_list")))


def first_sender(from_list: str | Column = "from_list") -> Column:
    """The From list up to its first ',', untrimmed and in its own case."""
    c = F.col(from_list) if isinstance(from_list, str) else from_list
    return F.substring_index(c, ",", 1)


def explode_recipients(addressed: DataFrame) -> DataFrame:
    """One row per exactly-distinct recipient string of each message."""
    return addressed.select(
        "msg_id", F.explode(F.array_distinct(F.split("to_list", ",", -1))).alias("recipient"))


def build_edges(messages: DataFrame, id_cols: tuple[str, ...] = ("msg_id",)) -> DataFrame:
    """Directed edges ``(msg_id, src, dst)`` from messages with address arrays.

    The sender is the first From address; each distinct To item (compared
    case-sensitively) gives one edge; both ends must hold a non-blank
    character and are lower-cased.  Self-loops stay, and a message may give
    the same lower-cased pair twice.  ``id_cols`` are carried along (none for
    a stream of rows without ids).
    """
    has_both = (F.size("from_addrs") > 0) & (F.size("to_addrs") > 0)
    exploded = (messages.where(has_both)
                .select(*id_cols, F.col("from_addrs")[0].alias("sender"),
                        F.explode(F.array_distinct("to_addrs")).alias("recipient")))
    return (exploded.where(is_non_blank("sender") & is_non_blank("recipient"))
            .select(*id_cols, F.lower("sender").alias("src"), F.lower("recipient").alias("dst")))


def build_edges_from_export(messages: DataFrame) -> DataFrame:
    """``build_edges`` over export rows (comma-joined address lists)."""
    return build_edges(export_addresses(messages))


def endpoints(edges: DataFrame) -> DataFrame:
    """The distinct addresses on any edge."""
    return edges.select(F.explode(F.array("src", "dst")).alias("email")).distinct()


def build_nodes(edges: DataFrame) -> DataFrame:
    """Every edge endpoint, sorted by code point and numbered from 0."""
    return with_row_index(endpoints(edges), ["email"], name="node_id")


def distinct_edges(edges: DataFrame) -> DataFrame:
    """Distinct ``(src, dst)`` pairs, so message volume carries no weight."""
    return edges.select("src", "dst").distinct()


def out_degrees(edges: DataFrame) -> DataFrame:
    """``(src, out_degree)``: distinct recipients per sender."""
    return distinct_edges(edges).groupBy("src").agg(F.count(F.lit(1)).alias("out_degree"))


def adjacency(edges: DataFrame) -> DataFrame:
    """Distinct edges with their sender's out-degree (flat rows, no arrays).

    The degree table has one row per sender.  Both sides are checkpointed: the
    edges are built once, and the join shuffles two plain tables, which lets
    adaptive execution split the partition of a hot sender.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    pairs = distinct_edges(edges).checkpoint()
    degrees = pairs.groupBy("src").agg(F.count(F.lit(1)).alias("out_degree")).checkpoint()
    return pairs.join(degrees, "src").select("src", "dst", "out_degree")


def initial_ranks(edges: DataFrame) -> DataFrame:
    """Rank 1.0 for every address that sends at least one edge."""
    return edges.select(F.col("src").alias("email")).distinct() \
        .select("email", F.lit(1.0).alias("pagerank"))


def rank_contributions(links: DataFrame, ranks: DataFrame) -> DataFrame:
    """What each sender passes to each recipient: rank / out-degree (inner join).

    Both sides are checkpointed, so that the join shuffles two plain tables and
    adaptive execution can split the partition of a hot sender.
    """
    ensure_checkpoint_dir(links.sparkSession)
    links, ranks = links.checkpoint(), ranks.checkpoint()
    return (links.join(ranks, links["src"] == ranks["email"])
            .select(links["src"], links["dst"],
                    (F.col("pagerank") / F.col("out_degree")).alias("contrib")))


def update_ranks(contribs: DataFrame, damping: float = 0.85) -> DataFrame:
    """``(1 - d) + d * sum(contrib)`` per recipient; no contribution, no row."""
    return contribs.groupBy(F.col("dst").alias("email")).agg(
        (F.lit(1.0 - damping) + F.lit(damping) * F.sum("contrib")).alias("pagerank"))


def address_degrees(edges: DataFrame, nodes: DataFrame | None = None) -> DataFrame:
    """Distinct correspondents in and out for every node (zero where none)."""
    pairs = distinct_edges(edges)
    outs = pairs.groupBy(F.col("src").alias("email")).agg(F.count(F.lit(1)).alias("out_degree"))
    ins = pairs.groupBy(F.col("dst").alias("email")).agg(F.count(F.lit(1)).alias("in_degree"))
    base = nodes.select("email") if nodes is not None else endpoints(edges)
    return (base.join(ins, "email", "left").join(outs, "email", "left")
            .select("email",
                    F.coalesce("in_degree", F.lit(0)).cast("long").alias("in_degree"),
                    F.coalesce("out_degree", F.lit(0)).cast("long").alias("out_degree")))


def reciprocal_pairs(edges: DataFrame) -> DataFrame:
    """Pairs a < b with edges both ways, and the edge count each way.

    One aggregation on the unordered pair replaces a self-join: each edge is
    keyed by (least, greatest) and counted in its direction.
    """
    e = edges.where(F.col("src") != F.col("dst"))
    a = F.least("src", "dst")
    b = F.greatest("src", "dst")
    counted = e.groupBy(a.alias("addr_a"), b.alias("addr_b")).agg(
        F.count(F.when(F.col("src") == a, 1)).alias("a_to_b"),
        F.count(F.when(F.col("src") == b, 1)).alias("b_to_a"))
    return counted.where((F.col("a_to_b") > 0) & (F.col("b_to_a") > 0))


def weighted_edges(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Message counts per directed pair, with numeric node ids."""
    counts = edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("messages"))
    src_ids = nodes.select(F.col("email").alias("src"), F.col("node_id").alias("src_id"))
    dst_ids = nodes.select(F.col("email").alias("dst"), F.col("node_id").alias("dst_id"))
    return (counts.join(src_ids, "src").join(dst_ids, "dst")
            .select("src_id", "dst_id", "src", "dst", "messages"))


def message_senders(messages: DataFrame, id_cols: tuple[str, ...] = ("msg_id",)) -> DataFrame:
    """``(msg_id, sender)``: the lower-cased first sender of addressed export rows."""
    sender = F.lower(first_sender())
    return (addressed_messages(messages)
            .select(*id_cols, sender.alias("sender"))
            .where(is_non_blank("sender")))


def sender_message_counts(messages: DataFrame, edges: DataFrame) -> DataFrame:
    """Messages and distinct recipients per lower-cased sender."""
    sent = message_senders(messages, id_cols=()).groupBy("sender").agg(
        F.count(F.lit(1)).alias("messages"))
    reach = distinct_edges(edges).groupBy(F.col("src").alias("sender")).agg(
        F.count(F.lit(1)).alias("recipients"))
    return (sent.join(reach, "sender", "left")
            .select("sender", "messages",
                    F.coalesce("recipients", F.lit(0)).cast("long").alias("recipients")))


def monthly_volume(messages: DataFrame, session_time_zone: str) -> DataFrame:
    """``(month, messages, senders)`` per UTC calendar month of the Date header.

    Every export row counts once; rows whose date cannot be read fall in the
    ``month`` null group, so the counts add up to the table.  ``senders`` is
    the number of distinct lower-cased first senders (blank ones excluded).
    The distinct count is planned as an aggregation on ``(month, sender)``
    first, so a month holding most of the mail is still spread over tasks.
    """
    sender = F.lower(first_sender())
    rows = messages.select(utc_month(sent_instant("sent_date"), session_time_zone).alias("month"),
                           F.when(is_non_blank(sender), sender).alias("sender"))
    return rows.groupBy("month").agg(F.count(F.lit(1)).alias("messages"),
                                     F.countDistinct("sender").alias("senders"))


def sender_activity_span(messages: DataFrame) -> DataFrame:
    """``(sender, messages, dated_messages, first_sent, last_sent)`` per sender.

    The sender is the lower-cased first address of the From list (blank
    ones excluded); ``first_sent`` and ``last_sent`` are the earliest and
    latest readable Date instants, null when none of its messages has one.
    One aggregation with map-side partial results, so a sender holding much
    of the archive is combined before the shuffle.
    """
    sender = F.lower(first_sender())
    rows = messages.select(sender.alias("sender"), sent_instant("sent_date").alias("_sent"))
    return rows.where(is_non_blank("sender")).groupBy("sender").agg(
        F.count(F.lit(1)).alias("messages"), F.count("_sent").alias("dated_messages"),
        F.min("_sent").alias("first_sent"), F.max("_sent").alias("last_sent"))


def address_case_variants(messages: DataFrame) -> DataFrame:
    """Addresses written in two or more spellings that differ only by case."""
    items = messages.select(F.explode(F.concat(
        F.coalesce(F.split("from_list", ",", -1), F.array().cast("array<string>")),
        F.coalesce(F.split("to_list", ",", -1), F.array().cast("array<string>")))).alias("item"))
    items = items.where(is_non_blank("item"))
    grouped = items.groupBy(F.lower("item").alias("address")).agg(
        F.array_sort(F.collect_set("item")).alias("spellings"),
        F.count(F.lit(1)).alias("occurrences"))
    return grouped.where(F.size("spellings") >= 2)
