"""Token totals of a document store, kept current from its change feed.

A ledger folder remembers every change without its text, and what it did to the
totals.  New changes are compared with those of the same documents only.  If one of
them belongs before changes that are known already, the effects of these are taken
back and entered anew, so late changes correct the days they belong to.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from maillens.functions.text import tokenize
from maillens.session import join_path
from maillens.sources import fs

# ``versions`` counts those that began or ended, also if they have no tokens.
COUNTS = ["inserted", "revised", "deleted", "added_tokens", "removed_tokens", "versions"]
CHANGE = ["doc_id", "changed_at", "change_id", "source", "digest", "tokens"]
CHANGES_DDL = "doc_id long, changed_at timestamp, change_id long, source string, digest string, tokens long"
EFFECTS_DDL = "day date, source string, " + ", ".join(f"{name} long" for name in COUNTS)


def _read(spark: SparkSession, ledger: str, part: str, schema: str) -> DataFrame:
    """One part of all updates that were completed."""
    done = [name for name in fs.list_names(spark, ledger) if fs.exists(spark, join_path(ledger, name, "done"))]
    if not done:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*(join_path(ledger, name, part) for name in done))


def effects(changes: DataFrame) -> DataFrame:
    """What the changes of whole documents did, per day and source.

    A change without text deletes the document.  One that leaves a document as it
    was has no effect.
    """
    in_order = Window.partitionBy("doc_id").orderBy("changed_at", "change_id")
    before = {name: F.lag(name).over(in_order).alias(f"old_{name}") for name in ("digest", "source", "tokens")}
    steps = changes.select("*", *before.values(), F.to_date("changed_at").alias("day"))
    had, has = F.col("old_digest").isNotNull(), F.col("digest").isNotNull()
    same = F.col("digest").eqNullSafe(F.col("old_digest")) & (~has | F.col("source").eqNullSafe(F.col("old_source")))

    def entry(source: str, **counts) -> F.Column:
        return F.struct(F.col(source).alias("source"), *[F.coalesce(counts.get(name, F.lit(0)), F.lit(0)).cast("long").alias(name) for name in COUNTS])

    begun = F.when(has, entry("source", versions=F.lit(1), inserted=(~had).cast("int"), revised=had.cast("int"), added_tokens=F.col("tokens")))
    ended = F.when(had, entry("old_source", versions=F.lit(1), deleted=(~has).cast("int"), removed_tokens=F.col("old_tokens")))
    entries = steps.where(~same).select("day", F.explode(F.array_compact(F.array(begun, ended))).alias("entry")).select("day", "entry.*")
    return entries.groupBy("day", "source").agg(*[F.sum(name).alias(name) for name in COUNTS])


def take_changes(spark: SparkSession, ledger: str, changes: DataFrame) -> None:
    """Bring a ledger up to date from change rows (change_id, changed_at, doc_id, source, text).

    Changes that it knows by their ``change_id`` alter nothing.  An update that
    stops half-way leaves no trace in the totals and can be run again.  Only one
    update may run at a time.
    """
    known = _read(spark, ledger, "changes", CHANGES_DDL)
    fresh = changes.dropDuplicates(["change_id"]).select(
        "doc_id", "changed_at", "change_id", "source", F.sha2("text", 256).alias("digest"),
        F.when(F.col("text").isNotNull(), F.size(tokenize("text"))).cast("long").alias("tokens"))
    update = join_path(ledger, uuid.uuid4().hex)
    fresh.join(known.select("change_id"), "change_id", "left_anti").select(CHANGE).write.parquet(join_path(update, "changes"))
    new = spark.read.schema(CHANGES_DDL).parquet(join_path(update, "changes"))
    before = known.join(new.select("doc_id").distinct(), "doc_id", "left_semi").select(CHANGE)
    undone = effects(before).select("day", "source", *[(-F.col(name)).alias(name) for name in COUNTS])
    moved = effects(before.union(new)).union(undone).groupBy("day", "source").agg(*[F.sum(name).alias(name) for name in COUNTS])
    moved.write.parquet(join_path(update, "effects"))
    fs.write_text(spark, join_path(update, "done"), "")


def daily_totals(spark: SparkSession, ledger: str) -> DataFrame:
    """Each day's changes per source and its current tokens at the end of that day."""
    days = _read(spark, ledger, "effects", EFFECTS_DDL).groupBy("day", "source").agg(*[F.sum(name).alias(name) for name in COUNTS])
    so_far = Window.partitionBy("source").orderBy("day")
    return days.where("versions > 0").select("day", "source", *COUNTS[:-1], F.sum(F.col("added_tokens") - F.col("removed_tokens")).over(so_far).alias("total_tokens"))
