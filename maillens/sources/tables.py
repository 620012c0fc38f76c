"""Parquet tables of an archive folder, read with declared schemas.

An archive folder holds one ``<name>.parquet`` (file or folder of parts) per
table.  Every reader declares its schema, so nothing is inferred and a scan
only reads the columns a plan uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from maillens.session import table_path

MAIL_EXPORT_SCHEMA = T.StructType([
    T.StructField("sent_date", T.StringType()),
    T.StructField("from_list", T.StringType()),
    T.StructField("to_list", T.StringType()),
    T.StructField("message", T.StringType()),
])

EDGE_FILE_SCHEMA = T.StructType([
    T.StructField("row_index", T.LongType()),
    T.StructField("from_addr", T.StringType()),
    T.StructField("to_addr", T.StringType()),
])

RAW_MAIL_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("mailbox", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("size_bytes", T.LongType()),
    T.StructField("envelope", T.StringType()),
    T.StructField("raw", T.BinaryType()),
])

THREAD_MAIL_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("raw", T.BinaryType()),
])

LEXICON_SCHEMA = T.StructType([T.StructField("lemma", T.StringType())])

EXCEPTIONS_SCHEMA = T.StructType([
    T.StructField("form", T.StringType()),
    T.StructField("lemma", T.StringType()),
])

SCHEMAS = {
    "mail_export": MAIL_EXPORT_SCHEMA,
    "edge_file": EDGE_FILE_SCHEMA,
    "raw_mail": RAW_MAIL_SCHEMA,
    "thread_mail": THREAD_MAIL_SCHEMA,
    "noun_lexicon": LEXICON_SCHEMA,
    "noun_exceptions": EXCEPTIONS_SCHEMA,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of an archive folder with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))


def mail_export(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "mail_export")


def edge_file(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "edge_file")


def raw_mail(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_mail")


def thread_mail(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "thread_mail")


def noun_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "noun_lexicon")


def noun_exceptions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "noun_exceptions")
