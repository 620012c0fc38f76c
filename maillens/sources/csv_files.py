"""The delimited files the archive tools exchange, as Spark CSV readers and writers.

* Messages: header ``Date|From|To|Message``, ``|`` separator, address lists
  comma-joined.
* Content: header ``|Message`` (an unnamed index column), ``|`` separator.
* Edges: header ``,From,To``; nodes: header ``,email``; ranks: header
  ``email,pagerank``; all comma-separated.

Fields are quoted only when they hold the separator, a quote, CR or LF, and
inner quotes are doubled; null is an empty field and an empty field reads
back as null.  White space is never trimmed.  Writers produce a folder of
part files whose names sort in row order, so readers that need stored order
number rows by file name and position.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from maillens.session import join_path
from maillens.sources import fs

_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "emptyValue": "",
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
}

MESSAGES_FILE_SCHEMA = T.StructType([
    T.StructField("Date", T.StringType()),
    T.StructField("From", T.StringType()),
    T.StructField("To", T.StringType()),
    T.StructField("Message", T.StringType()),
])

CONTENT_FILE_SCHEMA = T.StructType([
    T.StructField("index", T.LongType()),
    T.StructField("message", T.StringType()),
])

EDGES_FILE_SCHEMA = T.StructType([
    T.StructField("edge_index", T.LongType()),
    T.StructField("src", T.StringType()),
    T.StructField("dst", T.StringType()),
])

NODES_FILE_SCHEMA = T.StructType([
    T.StructField("node_id", T.LongType()),
    T.StructField("email", T.StringType()),
])

RANKS_FILE_SCHEMA = T.StructType([
    T.StructField("email", T.StringType()),
    T.StructField("pagerank", T.DoubleType()),
])


def write_csv(df: DataFrame, path: str, sep: str = ",", order_by: str | None = None,
              columns: dict[str, str] | None = None, mode: str = "overwrite") -> None:
    """Write ``df`` as CSV part files.

    With ``order_by`` the rows are range-partitioned and sorted, so part
    files follow that order.  ``columns`` maps source columns to header
    names (a name may be '' for an unnamed index column).
    """
    out = df
    if order_by is not None:
        out = df.repartitionByRange(order_by).sortWithinPartitions(order_by)
    if columns is not None:
        out = out.select(*[F.col(src).alias(name) for src, name in columns.items()])
    out.write.mode(mode).options(**_WRITE_OPTIONS).option("sep", sep).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType, sep: str = ",",
             multi_line: bool = True) -> DataFrame:
    """Read CSV with a declared schema (no inference); the header is skipped."""
    return (spark.read.schema(schema).options(**_READ_OPTIONS).option("sep", sep)
            .option("multiLine", "true" if multi_line else "false").csv(path))


def with_file_position(df: DataFrame, name: str = "row_number") -> DataFrame:
    """Number rows of a non-split file read 0 .. n-1 by file name, then line.

    Each file of a multi-line read is parsed whole by one task, so its rows
    are contiguous and in order there.  A row's number is the count of rows
    in earlier files plus its position in its file, found from one small
    table of per-file counts.  File reads place rows the same way every time
    (the split plan depends only on the listing), so the count pass and the
    numbering pass agree without materialising the data.
    """
    tagged = (df.withColumn("_file", F.col("_metadata.file_path"))
              .withColumn("_file_name", F.col("_metadata.file_name"))
              .withColumn("_mid", F.monotonically_increasing_id()))
    stats = (tagged.groupBy("_file", "_file_name")
             .agg(F.min("_mid").alias("_first"), F.count(F.lit(1)).alias("_n")).collect())
    stats.sort(key=lambda r: (r["_file_name"], r["_file"]))
    offsets, running = [], 0
    for r in stats:
        offsets.append((r["_file"], r["_first"], running))
        running += r["_n"]
    table = df.sparkSession.createDataFrame(offsets, "_file string, _first long, _offset long")
    numbered = tagged.join(F.broadcast(table), "_file")
    return numbered.select(
        (F.col("_offset") + F.col("_mid") - F.col("_first")).alias(name), *df.columns)


def export_rows(messages: DataFrame) -> DataFrame:
    """Parsed messages (address arrays) as the four text fields of the export."""
    return messages.select(
        F.col("date").alias("Date"),
        F.array_join("from_addrs", ",").alias("From"),
        F.array_join("to_addrs", ",").alias("To"),
        F.col("message").alias("Message"))


def write_messages(messages: DataFrame, path: str, order_by: str | None = None) -> None:
    """Write ``Date|From|To|Message`` rows (text columns of those names)."""
    write_csv(messages, path, sep="|", order_by=order_by,
              columns={c: c for c in MESSAGES_FILE_SCHEMA.names})


def read_messages_file(spark: SparkSession, path: str) -> DataFrame:
    """The raw four text fields of a messages file."""
    return read_csv(spark, path, MESSAGES_FILE_SCHEMA, sep="|")


def read_messages(spark: SparkSession, path: str) -> DataFrame:
    """Typed messages: ``msg_id`` by file position, address lists as arrays.

    Address fields are split at every ',', keeping empty items and spaces;
    an empty field gives [].
    """
    raw = with_file_position(read_messages_file(spark, path), "msg_id")

    def split(c):
        return F.when(F.col(c).isNull(), F.array().cast("array<string>")).otherwise(
            F.split(F.col(c), ",", -1))

    return raw.select("msg_id", F.col("Date").alias("date"), split("From").alias("from_addrs"),
                      split("To").alias("to_addrs"), F.col("Message").alias("message"))


def write_content(content: DataFrame, path: str) -> None:
    """``|Message`` file: unnamed index column (the message id), then the text."""
    write_csv(content, path, sep="|", order_by="msg_id",
              columns={"msg_id": "", "message": "Message"})


def read_content(spark: SparkSession, path: str) -> DataFrame:
    """``(index, message)`` of a content file, whole texts kept."""
    return read_csv(spark, path, CONTENT_FILE_SCHEMA, sep="|")


def write_edges(edges: DataFrame, path: str, in_order: bool = False) -> None:
    """``,From,To`` file from numbered edges ``(edge_index, src, dst)``.

    Rows as ``with_row_index`` leaves them are ``in_order``: they are written
    as they stand, without another sort.
    """
    write_csv(edges, path, order_by=None if in_order else "edge_index",
              columns={"edge_index": "", "src": "From", "dst": "To"})


def read_edges(spark: SparkSession, path: str) -> DataFrame:
    """``(src, dst)`` from the second and third fields; the header is skipped.

    Edge files hold no line breaks, so the read is split across tasks.
    """
    return read_csv(spark, path, EDGES_FILE_SCHEMA, multi_line=False).select("src", "dst")


def read_numbered_edges(spark: SparkSession, path: str) -> DataFrame:
    """``(edge_index, src, dst)`` exactly as written (quoted line breaks kept)."""
    return read_csv(spark, path, EDGES_FILE_SCHEMA)


def write_nodes(nodes: DataFrame, path: str, in_order: bool = False) -> None:
    """``,email`` file in node order; see ``write_edges`` for ``in_order``."""
    write_csv(nodes, path, order_by=None if in_order else "node_id", columns={"node_id": "", "email": "email"})


def read_nodes(spark: SparkSession, path: str) -> DataFrame:
    return read_csv(spark, path, NODES_FILE_SCHEMA)


def write_single_csv(df: DataFrame, path: str, sep: str = ",") -> None:
    """Write a small, already ordered result as one CSV file at ``path``.

    Only for bounded results (a top-k): all rows go through one task.  The
    part file is written beside the target and moved into place.  An earlier
    file stays beside it, with the time of its last change in its name.
    """
    spark = df.sparkSession
    staging = f"{path.rstrip('/')}.parts-{uuid.uuid4().hex}"
    df.coalesce(1).write.options(**_WRITE_OPTIONS).option("sep", sep).csv(staging)
    parts = [p for p in fs.list_files(spark, staging) if p.rsplit("/", 1)[-1].startswith("part-")]
    if len(parts) != 1:
        raise RuntimeError(f"expected one part file in {staging}, found {len(parts)}")
    if fs.exists(spark, path):
        fs.rename(spark, path, f"{path}.{fs.modified(spark, path)}")
    fs.rename(spark, parts[0], path)
    fs.delete_own(spark, staging)


def write_ranks(top: DataFrame, path: str) -> None:
    """``email,pagerank`` file, best first (rows carry ``position``)."""
    write_single_csv(top.orderBy("position").select("email", "pagerank"), path)


def read_ranks(spark: SparkSession, path: str) -> DataFrame:
    """``(line, email, pagerank)``: line is the 1-based data line number."""
    rows = with_file_position(read_csv(spark, path, RANKS_FILE_SCHEMA), "line")
    return rows.select((F.col("line") + 1).cast("int").alias("line"), "email", "pagerank")
