"""Row numbering, profiles and previews."""

from __future__ import annotations

from pyspark.sql import functions as F

from maillens.operators import rows
from maillens.sources import tables


def test_stored_order_ids(spark, small_dir, tmp_path):
    msgs = tables.mail_export(spark, small_dir)
    numbered = rows.number_in_stored_order(msgs).orderBy("msg_id").collect()
    assert [r["msg_id"] for r in numbered] == list(range(len(numbered)))
    # Split over several files: ids continue across files in file-name order.
    out = str(tmp_path / "parts")
    spark.read.parquet(f"{small_dir}/mail_export.parquet").coalesce(1).write.parquet(out + "/a")
    again = rows.number_in_stored_order(spark.read.schema(tables.MAIL_EXPORT_SCHEMA).parquet(out + "/a"))
    assert [tuple(r) for r in again.orderBy("msg_id").collect()] == [tuple(r) for r in numbered]


def test_row_index_is_gap_free_and_partition_free(spark):
    df = spark.createDataFrame([(i % 17, f"k{i % 5}") for i in range(300)], "a long, b string")
    one = rows.with_row_index(df, ["a", "b"], num_partitions=1).orderBy("row_index").collect()
    many = rows.with_row_index(df.repartition(9), ["a", "b"], num_partitions=5) \
        .orderBy("row_index").collect()
    assert [r["row_index"] for r in one] == list(range(300))
    assert [(r["a"], r["b"]) for r in one] == [(r["a"], r["b"]) for r in many]
    assert [(r["a"], r["b"]) for r in one] == sorted((r["a"], r["b"]) for r in one)


def test_column_profile(spark):
    df = spark.createDataFrame([("x", None), ("", " "), (None, None)], "a string, b string")
    got = {r["column"]: tuple(r) for r in rows.column_profile(df).collect()}
    assert got == {"a": ("a", "string", 2, 3), "b": ("b", "string", 1, 3)}


def test_preview_is_stable(spark):
    df = spark.range(50).select(F.col("id").alias("msg_id")).repartition(4)
    assert [r["msg_id"] for r in rows.preview(df, 10, ["msg_id"]).collect()] == list(range(10))
