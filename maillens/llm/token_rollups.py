"""Token totals by source, language and tokenizer, kept up to date by signed changes.

Totals are additive: an inserted document adds its tokens, a deleted one takes
them away, and a revised one does both.  A batch of changes is summed up and
committed once under its id.  Totals are the sum over committed batches, so
nothing is counted again when documents change or a batch is repeated.
"""

from __future__ import annotations

import base64
import os
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from maillens.session import join_path, scratch_path
from maillens.sources import fs
from maillens.sources.tables import read_table

VOCABULARY = "byte_bpe_50k.tiktoken"
# Splits text into pieces before merging; belongs to the vocabulary.
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# The pattern matcher gives up on blanks without end; these are one piece, but for the last if text follows.
LONG_BLANKS = re.compile(r"[^\S\x1c-\x1f]{2000,}")
GROUPS = ["source", "lang", "tokenizer"]


def count_text(text: str, encoding: tiktoken.Encoding, one_piece: tiktoken.Encoding) -> int:
    """Tokens of a text; ``one_piece`` merges the same tokens without splitting."""
    tokens, start = 0, 0
    for blanks in LONG_BLANKS.finditer(text):
        end = blanks.end() - (blanks.end() < len(text))
        tokens += len(encoding.encode_ordinary(text[start:blanks.start()])) + len(one_piece.encode_ordinary(text[blanks.start():end]))
        start = end
    return tokens + len(encoding.encode_ordinary(text[start:]))


def count_tokens(docs: DataFrame, vocabulary_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, source, lang, tokenizer, tokens) of each row; null and empty texts have no tokens.

    ``vocabulary_file`` holds one base64 token and its rank per line; its name
    without extension names the tokenizer version.
    """
    with open(vocabulary_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    version = os.path.basename(vocabulary_file).rsplit(".", 1)[0]
    rows = docs.select(F.struct(F.col(id_col).alias("id"), F.col("source").cast("string").alias("source"),
                                F.col("lang").cast("string").alias("lang")).alias("row"),
                       F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, one_piece = (tiktoken.Encoding(version, pat_str=pattern, mergeable_ranks=shared.value, special_tokens={})
                               for pattern in (PIECES, r"[\s\S]+"))
        for batch in batches:
            tokens = [count_text(text.as_py(), encoding, one_piece) for text in batch.column("text")]
            yield pa.record_batch([batch.column("row"), pa.array(tokens, pa.int64())], names=["row", "tokens"])

    counted = rows.mapInArrow(run, f"row {rows.schema['row'].dataType.simpleString()}, tokens long")
    return counted.select("row.*", F.lit(version).alias("tokenizer"), "tokens")


def signed_changes(before: DataFrame | None, after: DataFrame) -> DataFrame:
    """Changes that lead from one set of counted documents to another.

    Each has a sign in ``documents``: 1 for a document that came, -1 for one that
    went.  A revised document goes with its old tokens and comes with the new;
    one that stayed the same gives no change.  Rows may repeat.
    """
    columns = ["id", *GROUPS, "tokens"]
    signed = after.select(*columns, F.lit(1).alias("documents"))
    if before is not None:
        signed = signed.union(before.select(*columns, F.lit(-1).alias("documents")))
    changed = signed.groupBy(columns).agg(F.sum("documents").alias("documents")).where("documents != 0")
    return changed.withColumn("tokens", F.col("tokens") * F.col("documents"))


def commit_batch(spark: SparkSession, store: str, batch_id: str, changes: DataFrame) -> bool:
    """Add a batch of changes to the totals in folder ``store``; False if it is there already.

    Changes are first written aside.  One small file then commits them, so a
    batch that fails half-way or is sent again never counts twice.
    """
    marker = join_path(store, "commits", batch_id)
    if fs.exists(spark, marker):
        return False
    attempt = f"{batch_id}-{uuid.uuid4().hex[:12]}"
    changes.groupBy(GROUPS).agg(F.sum("documents").cast("long").alias("documents"), F.sum("tokens").cast("long").alias("tokens")).write.parquet(
        join_path(store, "batches", attempt))
    return fs.create_text(spark, marker, attempt)


def totals(spark: SparkSession, store: str) -> DataFrame:
    """(source, lang, tokenizer, documents, tokens) over all committed batches, without empty groups."""
    commits = [fs.read_text(spark, join_path(store, "commits", name)) for name in fs.list_names(spark, join_path(store, "commits"))
               if not name.startswith(".")]
    schema = "source string, lang string, tokenizer string, documents long, tokens long"
    if not commits:
        return spark.createDataFrame([], schema)
    batches = spark.read.schema(schema).parquet(*(join_path(store, "batches", name) for name in commits))
    return batches.groupBy(GROUPS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")).where(
        "documents != 0 or tokens != 0")


def document_token_totals(spark: SparkSession, data_dir: str, vocabulary_file: str | None = None) -> DataFrame:
    """Token totals of all documents, committed as the first batch of a new store."""
    path = vocabulary_file or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    store = scratch_path(spark, "token-totals")
    counted = count_tokens(read_table(spark, data_dir, "documents"), path)
    commit_batch(spark, store, "documents", signed_changes(None, counted))
    return totals(spark, store)
