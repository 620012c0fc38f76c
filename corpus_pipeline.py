"""Clean a corpus of documents for training, stage by stage.

Each stage takes ``(spark, docs, data_dir)`` and returns the documents it
keeps, with the columns of the ``documents`` table.  ``run`` writes each
stage's result to the shared folder and reads it again, so a lost executor
repeats a part of one stage only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from maillens.llm import decontaminate, language_id, mixing, simhash, substring_dedup
from maillens.llm.word_arrays import quoted
from maillens.session import scratch_path
from maillens.sources.tables import read_table


def _columns(docs: DataFrame) -> list[Column]:
    """The columns of ``docs``, whatever characters their names have."""
    return [F.col(quoted(name)) for name in docs.columns]


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without a language: null texts and texts without a letter.

    All others stay, also if no document is labelled and so no language is learned.
    """
    model = language_id.learn(docs.select(F.col("doc_id").alias("id"), "text", "lang"))
    if model is None:
        return docs.where(language_id.has_letter(F.col("text")))
    return language_id.predict(docs, model).where(F.col("lang_pred") != language_id.UNKNOWN).select(_columns(docs))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group.

    Of rows that repeat an id one stays, chosen by a hash of the text; rows without an id stay.
    """
    groups = simhash.near_duplicate_groups(docs.where("doc_id is not null"))
    first = groups.select(F.col("component_id").alias("doc_id")).distinct()
    in_order = Window.partitionBy("doc_id").orderBy(F.xxhash64("text"))
    kept = docs.join(first, "doc_id", "left_semi").select(F.struct(*_columns(docs)).alias("row"), F.row_number().over(in_order).alias("copy"))
    return kept.where("copy = 1").select("row.*").union(docs.where("doc_id is null"))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove passages that stand earlier; drop documents of which no word is left."""
    cut = substring_dedup.remove_repeated_passages(docs).where("n_removed = 0 or n_removed < n_words")
    return cut.withColumn("n_chars", F.length("text").cast("long")).select(_columns(docs))


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    hits = decontaminate.benchmark_hits(docs, read_table(spark, data_dir, "benchmark"))
    return hits.where(F.size("hit_words") == 0).select(_columns(docs))


def mix_to_target_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents of the mix, with ``copies``: how often each is taken (1 to 3).

    A column that is already called so is replaced.
    """
    docs = docs.drop("copies")
    mix = mixing.mix_sources(docs).where("copies > 0").groupBy(F.col("doc_id").alias("of")).agg(
        F.max("copies").alias("copies"))
    rows = docs.select(F.struct(*_columns(docs)).alias("row"))
    return rows.join(mix, F.col("row.doc_id").eqNullSafe(F.col("of"))).select("row.*", "copies")


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("benchmark_text", drop_benchmark_text),
    ("source_mix", mix_to_target_weights),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table and return the mix."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name)
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
