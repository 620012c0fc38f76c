"""Row numbering, column profiles and previews.

Exports carry a gap-free 0-based row index.  A global window would pull every
row into one task, so both numbering operators work per partition and add a
running offset taken from a small table of per-file or per-partition counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from maillens.session import ensure_checkpoint_dir

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row position in its low 33 bits


def number_in_stored_order(df: DataFrame, name: str = "msg_id") -> DataFrame:
    """Number the rows of a Parquet scan 0 .. n-1 in stored order.

    Stored order is data files in ascending file name, then rows in their
    order inside each file.  ``df`` must come straight from
    ``spark.read.parquet`` (it uses the hidden ``_metadata`` columns).  The
    result does not depend on partitioning: each row's id is the number of
    rows in earlier files plus its position in its own file.  The per-file
    counts (one row per data file, which the driver lists anyway) are
    computed once and joined back by broadcast.
    """
    tagged = df.withColumn("_file_name", F.col("_metadata.file_name")) \
               .withColumn("_file_path", F.col("_metadata.file_path")) \
               .withColumn("_row_in_file", F.col("_metadata.row_index"))
    counts = (tagged.groupBy("_file_name", "_file_path")
              .agg(F.count(F.lit(1)).alias("_n"))
              .collect())
    counts.sort(key=lambda r: (r["_file_name"], r["_file_path"]))
    offsets, running = [], 0
    for row in counts:
        offsets.append((row["_file_path"], running))
        running += row["_n"]
    spark = df.sparkSession
    if offsets:
        offset_df = spark.createDataFrame(offsets, "_file_path string, _offset long")
    else:
        offset_df = spark.createDataFrame([], "_file_path string, _offset long")
    numbered = tagged.join(F.broadcast(offset_df), "_file_path")
    return (numbered
            .withColumn(name, F.col("_offset") + F.col("_row_in_file"))
            .select(name, *df.columns))


def with_row_index(df: DataFrame, order_by: Sequence[str | Column], name: str = "row_index",
                   num_partitions: int | None = None) -> DataFrame:
    """Add a gap-free 0-based index following ``order_by``.

    Rows are range-partitioned and sorted inside each partition, so partition
    ``p`` holds a contiguous slice of the order.  The slice is checkpointed so
    that the count pass and the numbering pass see the same rows, partition
    sizes are gathered (one row per partition), and each row gets the size of
    all earlier partitions plus its position in its own.  Rows equal on the
    sort key take consecutive numbers.
    """
    ensure_checkpoint_dir(df.sparkSession)
    cols = list(order_by)
    ranged = (df.repartitionByRange(num_partitions, *cols) if num_partitions
              else df.repartitionByRange(*cols))
    ranged = (ranged.sortWithinPartitions(*cols)
              .withColumn("_mid", F.monotonically_increasing_id())
              .checkpoint())
    part = F.shiftright(F.col("_mid"), _LOCAL_BITS)
    sizes = ranged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n")).collect()
    sizes.sort(key=lambda r: r["_part"])
    offsets, running = [], 0
    for row in sizes:
        offsets.append((row["_part"], running))
        running += row["_n"]
    offset_df = df.sparkSession.createDataFrame(offsets, "_part long, _offset long")
    local = F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    return (ranged.withColumn("_part", part)
            .join(F.broadcast(offset_df), "_part")
            .withColumn(name, F.col("_offset") + local)
            .select(name, *df.columns))


def spread(df: DataFrame, *keys: str, source: DataFrame | None = None) -> DataFrame:
    """Hash-partition rows by ``keys`` over all cores when the input has fewer partitions.

    A Parquet file splits only at row-group boundaries, so a table written as
    a few large row groups is read by a few tasks, and per-row work on it
    (MIME decoding, regular expressions, lemmas) would use a few cores.  An
    input with at least one partition per core is returned unchanged, which
    is the case for any large table: no shuffle is added where the scan
    already spreads the work.  Hashing by a row key keeps the placement the
    same when a task is retried.

    The partition count is read from ``source`` (default ``df``), which
    should be the plain table scan ``df`` comes from: asking a plan that
    contains shuffles for its partition count would run them.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    probe = df if source is None else source
    if probe.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores, *keys)


def column_profile(df: DataFrame) -> DataFrame:
    """Row count and non-null count per column, in one aggregation pass.

    Empty and blank strings count as present.  One output row per column:
    ``column, dtype, non_null, n_rows``.
    """
    fields = df.schema.fields
    aggs = [F.count(F.col(f"`{f.name}`")).alias(f"c{i}") for i, f in enumerate(fields)]
    totals = df.agg(F.count(F.lit(1)).alias("n_rows"), *aggs)
    stack_args = ", ".join(
        f"'{f.name}', '{f.dataType.simpleString()}', c{i}" for i, f in enumerate(fields))
    return totals.selectExpr(
        f"stack({len(fields)}, {stack_args}) as (`column`, dtype, non_null)", "n_rows"
    ).select("column", "dtype", F.col("non_null").cast("long"), F.col("n_rows").cast("long"))


def preview(df: DataFrame, n: int = 10, order_by: Sequence[str | Column] = ()) -> DataFrame:
    """The first ``n`` rows in a stable order (a top-k, not a full sort)."""
    ordered = df.orderBy(*order_by) if order_by else df
    return ordered.limit(n)


def positions(df: DataFrame, order_by: Sequence[Column], name: str = "position") -> DataFrame:
    """1-based positions over a small, already limited result (a top-k)."""
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order_by)).cast("int"))
