"""A message table keyed by Message-ID, merged from batches of raw files.

The table lives in a folder of versions, ``v=000001``, ``v=000002``, ...;
each merge reads the latest complete version and the batch, keeps one row
per key (the file with the latest ``received_at``, ties by the greatest
path) and writes the next version.  The rule is a maximum, so merging is
order-free and rerunning a batch changes nothing.  Files without a
Message-ID header are kept in the version's ``quarantine`` folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from maillens.operators import messages as M
from maillens.session import join_path
from maillens.sources import fs

TABLE_SCHEMA = "message_id string, path string, received_at timestamp"
QUARANTINE_SCHEMA = "path string, reason string"


def message_ids(raw: DataFrame) -> DataFrame:
    """``path, received_at, message_id`` (null when the header is missing)."""
    h = M.with_headers(raw, ("path", "received_at"), ("Message-ID",))
    return h.select("path", "received_at", F.col("message_id"))


def _versions(spark: SparkSession, table_dir: str) -> list[int]:
    out = []
    for name in fs.list_names(spark, table_dir):
        if name.startswith("v=") and fs.exists(
                spark, join_path(table_dir, name, "table", "_SUCCESS")) and fs.exists(
                spark, join_path(table_dir, name, "quarantine", "_SUCCESS")):
            out.append(int(name[2:]))
    return sorted(out)


def _version_dir(table_dir: str, v: int) -> str:
    return join_path(table_dir, f"v={v:06d}")


def read_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The latest complete version of the message table (empty if none)."""
    versions = _versions(spark, table_dir)
    if not versions:
        return spark.createDataFrame([], TABLE_SCHEMA)
    return spark.read.parquet(join_path(_version_dir(table_dir, versions[-1]), "table"))


def read_quarantine(spark: SparkSession, table_dir: str) -> DataFrame:
    versions = _versions(spark, table_dir)
    if not versions:
        return spark.createDataFrame([], QUARANTINE_SCHEMA)
    return spark.read.parquet(join_path(_version_dir(table_dir, versions[-1]), "quarantine"))


def merge_batch(spark: SparkSession, table_dir: str, raw_batch: DataFrame) -> int:
    """Merge a batch of raw files into the table; returns the new version."""
    versions = _versions(spark, table_dir)
    keyed = message_ids(raw_batch)
    fresh = keyed.where(F.col("message_id").isNotNull()).select(
        "message_id", "path", "received_at")
    held = keyed.where(F.col("message_id").isNull()).select(
        "path", F.lit("no_message_id").alias("reason"))
    merged = read_table(spark, table_dir).unionByName(fresh)
    best = merged.groupBy("message_id").agg(
        F.max(F.struct("received_at", "path")).alias("b"))
    table = best.select("message_id", F.col("b.path").alias("path"),
                        F.col("b.received_at").alias("received_at"))
    quarantine = read_quarantine(spark, table_dir).unionByName(held).distinct()
    nxt = (versions[-1] + 1) if versions else 1
    target = _version_dir(table_dir, nxt)
    table.write.mode("overwrite").parquet(join_path(target, "table"))
    quarantine.write.mode("overwrite").parquet(join_path(target, "quarantine"))
    return nxt
