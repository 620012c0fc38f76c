"""Jobs over raw message files and over free text.

Raw files come from the archive's ``raw_mail`` table (``path, mailbox,
received_at, size_bytes, envelope, raw``).  Parsing never shuffles; the
per-mailbox summary and the duplicate search aggregate with map-side
partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from maillens.functions import text as T
from maillens.operators import messages as M, quotes, rows, threads
from maillens.session import join_path, scratch_path
from maillens.sources import tables


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return rows.spread(tables.raw_mail(spark, data_dir), "path")


def strip_non_ascii(spark: SparkSession, data_dir: str) -> DataFrame:
    return _raw(spark, data_dir).select("path", T.ascii_bytes_text("raw").alias("text"))


def extract_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.extract_headers(_raw(spark, data_dir))


def decode_subject(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.decode_subjects(_raw(spark, data_dir))


def extract_body(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.extract_bodies(_raw(spark, data_dir))


def extract_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    h = M.extract_headers(_raw(spark, data_dir))
    return h.select("path", T.extract_addresses("to_hdr").alias("to_addrs"))


def parse_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.parse_messages(_raw(spark, data_dir))


def html_only_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.html_only_messages(_raw(spark, data_dir))


def quarantine_unparseable_files(spark: SparkSession, data_dir: str,
                                 side_table: str | None = None) -> DataFrame:
    """Set aside files that are not mail; returns the side table as written."""
    side = side_table or join_path(scratch_path(spark, "quarantine"), "quarantined")
    passing, held = M.split_quarantine(_raw(spark, data_dir))
    held.write.mode("overwrite").parquet(side)
    return spark.read.parquet(side)


def parse_error_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse all mail, damaged messages included, and report the damage.

    Writes the tables ``messages`` and ``errors`` below ``out_dir`` (a new
    folder by default) and returns the second.  Each file is parsed once.
    """
    out = out_dir or scratch_path(spark, "parsed")
    passing, _ = M.split_quarantine(_raw(spark, data_dir))
    M.parse_messages(passing, extra=("body", "errors")).write.parquet(join_path(out, "messages"))
    M.parse_errors(spark.read.parquet(join_path(out, "messages"))).write.parquet(join_path(out, "errors"))
    return spark.read.parquet(join_path(out, "errors"))


def attachment_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.attachment_inventory(_raw(spark, data_dir))


def _thread_mail(spark: SparkSession, data_dir: str) -> DataFrame:
    return rows.spread(tables.thread_mail(spark, data_dir), "path")


def thread_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    return threads.thread_sizes(_thread_mail(spark, data_dir))


def reply_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many messages each correspondent answered, and the median delay."""
    return threads.median_delays(threads.reply_delays(_thread_mail(spark, data_dir)))


def own_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each reply adds to the message it answers."""
    return quotes.own_words(_thread_mail(spark, data_dir))


def mailbox_parse_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.mailbox_parse_summary(_raw(spark, data_dir))


def duplicate_raw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.duplicate_raw_files(_raw(spark, data_dir))


def strip_html(spark: SparkSession, data_dir: str) -> DataFrame:
    pages = spark.read.parquet(tables.table_path(data_dir, "pages")).select("page_id", "html")
    return pages.select("page_id", T.strip_html("html").alias("text"))


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(tables.table_path(data_dir, "documents")).select("doc_id", "text")


def join_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return _documents(spark, data_dir).select("doc_id", T.join_lines("text").alias("text"))


def clean_body(spark: SparkSession, data_dir: str) -> DataFrame:
    return _documents(spark, data_dir).select("doc_id", T.clean_body("text").alias("text"))
