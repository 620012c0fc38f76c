"""End-to-end jobs from raw message files to ranks and topics.

The raw archive is parsed once into the message table, which is persisted;
the rank branch and the topic branch both start from it.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from maillens.operators import graph, messages as M, pagerank as pr, rows
from maillens.plans.topic_jobs import TopicCorpus, topic_report
from maillens.session import join_path, scratch_path
from maillens.sources import csv_files as C
from maillens.sources import tables


def parsed_archive(raw: DataFrame) -> DataFrame:
    """Parse every raw file once; ``msg_id`` numbers files in path order.

    Numbering reads its input twice (to find the ranges of paths, then to sort
    it), so the parsed rows are persisted until it is done.
    """
    parsed = M.parse_messages(raw, keep=("path",)).persist(StorageLevel.MEMORY_AND_DISK)
    numbered = rows.with_row_index(parsed, ["path"], name="msg_id").persist(StorageLevel.MEMORY_AND_DISK)
    parsed.unpersist()
    return numbered


def archive_ranks(messages: DataFrame, iterations: int = 20, n: int = 100) -> DataFrame:
    """Top ``n`` correspondents of parsed messages by PageRank."""
    edges = graph.build_edges(messages).select("src", "dst")
    return pr.top_ranks(pr.pagerank(edges, iterations=iterations), n)


def archive_corpus(spark: SparkSession, messages: DataFrame, data_dir: str) -> TopicCorpus:
    """The topic corpus of parsed messages: one document per file."""
    content = messages.select("msg_id", "message")
    return TopicCorpus(content, tables.noun_lexicon(spark, data_dir),
                       tables.noun_exceptions(spark, data_dir))


def pagerank_from_raw_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    messages = parsed_archive(rows.spread(tables.raw_mail(spark, data_dir), "path"))
    return archive_ranks(messages)


def topics_from_raw_archive(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    messages = parsed_archive(rows.spread(tables.raw_mail(spark, data_dir), "path"))
    return topic_report(archive_corpus(spark, messages, data_dir), k)


def archive_to_ranks_and_topics(spark: SparkSession, data_dir: str, k: int = 20,
                                out_dir: str | None = None) -> DataFrame:
    """Parse once, then rank correspondents and find topics from the same messages.

    Writes the ranks CSV and the topic table below ``out_dir`` and returns
    the top 100.
    """
    out = out_dir or scratch_path(spark, "archive-report")
    messages = parsed_archive(rows.spread(tables.raw_mail(spark, data_dir), "path"))
    top = archive_ranks(messages).persist()
    C.write_ranks(top, join_path(out, "pagerank.csv"))
    report = topic_report(archive_corpus(spark, messages, data_dir), k, show=False)
    report.write.mode("overwrite").parquet(join_path(out, "topics"))
    return top.select("position", "email", F.col("pagerank"))
