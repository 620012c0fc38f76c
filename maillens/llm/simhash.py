"""Near-duplicate groups of documents by SimHash fingerprints.

Fingerprints are compared by meeting in the middle: each one is sent to every
fingerprint within half the allowed distance of it.  Two fingerprints lie
within the distance exactly if they meet at one of those places.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from maillens.operators.components import connected_components
from maillens.session import ensure_checkpoint_dir
from maillens.sources.tables import read_table

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42


def fingerprint_text(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of one text: a bit is 1 if over half of its shingles' hashes have it.

    A-Z are lower-cased and words end at ASCII white space.  Repeated shingles
    count each time.  A text of fewer words is one shingle; no word gives 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    parts = [words[i:] for i in range(shingle_words)]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(b" ".join(x), HASH_SEED) for x in zip(*parts)]
                      or [digest(b" ".join(words), HASH_SEED)], dtype=">u8")
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[start:start + (1 << 16)].view(np.uint8))
        ones += bits.reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def with_fingerprint(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(id, simhash) of every row; simhash holds the 64 bits as a signed long."""
    id_type = docs.schema[id_col].dataType

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.fromiter((fingerprint_text(t.as_py(), shingle_words)
                                  for t in batch.column(1)), np.uint64, batch.num_rows)
            yield pa.record_batch([batch.column(0), pa.array(prints.view(np.int64))],
                                  names=["id", "simhash"])

    schema = f"id {id_type.simpleString()}, simhash long"
    return (docs.select(F.col(id_col), F.col(text_col).cast("string")).mapInArrow(run, schema)
            .withColumnRenamed("id", id_col))


def fingerprint_links(prints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Links (simhash, other) that connect all fingerprints within ``max_distance`` bits.

    ``max_distance`` is even.  ``prints`` holds distinct fingerprints.  Those
    that meet at one place are within the distance of each other, so linking
    each to the smallest there keeps every connection without listing all
    pairs.  At most ``1 + 64`` fingerprints can meet at a place for distance 2,
    however large a group of near copies is.
    """
    if max_distance < 0 or max_distance % 2:
        raise ValueError("max_distance must be even")
    masks = [sum(1 << bit for bit in bits) for n in range(max_distance // 2 + 1)
             for bits in combinations(range(64), n)]
    signed = np.array(masks, np.uint64).view(np.int64).tolist()
    places = prints.select("simhash", F.explode(F.lit(signed)).alias("mask")).select(
        "simhash", F.col("simhash").bitwiseXOR(F.col("mask")).alias("place"))
    meeting = places.withColumn("other", F.min("simhash").over(Window.partitionBy("place")))
    return (meeting.where("simhash != other").select("simhash", "other").distinct()
            .where(_distance("simhash", "other") <= max_distance))


def _distance(a: str, b: str) -> Column:
    return F.bit_count(F.col(a).bitwiseXOR(F.col(b)))


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          shingle_words: int = SHINGLE_WORDS,
                          max_distance: int = MAX_DISTANCE) -> DataFrame:
    """(id, simhash, component_id) of every row; component_id is the group's smallest id.

    Rows whose fingerprints differ in ``max_distance`` bits or fewer are linked,
    and links chain.  Equal texts share a fingerprint, so copies cost one entry
    each and are never paired.  Texts without words (null, empty, blank) have
    fingerprint 0 and link like any other.  Rows that repeat an id are kept and
    carry their own fingerprints.  A null id never names a group unless all its
    ids are null.  Other columns of ``docs`` are not read.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    prints = with_fingerprint(docs, id_col, text_col, shingle_words).checkpoint()
    classes = prints.groupBy("simhash").agg(F.min(id_col).alias("first_id"))
    roots = connected_components(fingerprint_links(classes.select("simhash"), max_distance))
    placed = classes.join(roots.withColumnRenamed("node", "simhash"), "simhash", "left").select(
        "simhash", "first_id", F.coalesce("root", "simhash").alias("root"))
    groups = placed.groupBy("root").agg(F.min("first_id").alias("component_id"))
    of_print = placed.join(groups, "root").select("simhash", "component_id")
    return prints.join(of_print, "simhash").select(id_col, "simhash", "component_id")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's SimHash in hex and the smallest doc_id of its near-duplicate group."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"),
                         "component_id")
