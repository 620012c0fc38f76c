"""Compact document fingerprints by one-permutation MinHash.

Each shingle of a text is hashed once.  The leading bits choose a bin, and each
bin keeps its smallest hash.  An empty bin takes the value of a filled one that
a hash of both bins chooses (optimal densification), so sparse texts compare
without bias.  Only the low bits of each bin are stored; chance matches
of these are corrected for when two fingerprints are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from maillens.session import ensure_checkpoint_dir
from maillens.sources.tables import read_table

SHINGLE_WORDS = 5
BIN_BITS = 7
BINS = 1 << BIN_BITS
STORED_BITS = 8
# An empty bin tries so many others, in an order that a hash gives.
PROBES = 24
# Ids are put in order within blocks of about so many rows.
BLOCK_ROWS = 65_536


def fingerprints(texts: DataFrame, keys: list[str], text_col: str = "text",
                 shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(keys, fingerprint): hex digits, two for each of 128 bins.

    Words end at ASCII white space and are compared unchanged.  A text of fewer
    than ``shingle_words`` words is one shingle; null and empty texts share a
    fingerprint.  Rows with equal keys are taken as one text with the shingles
    of all.  If ``texts`` is partitioned by its keys, nothing is shuffled.
    """
    trimmed = F.btrim(F.coalesce(text_col, F.lit("")), F.lit(" \t\n\x0b\f\r"))
    words = texts.select(*keys, F.split(trimmed, r"[\x20\x09-\x0D]+").alias("words"))
    size = F.size("words")
    shifted = F.arrays_zip(*(F.slice("words", k + 1, size).alias(f"w{k}") for k in range(shingle_words)))
    shingles = words.select(*keys, F.explode(F.slice(shifted, 1, F.greatest(size - shingle_words + 1, F.lit(1)))).alias("s"))
    smallest = shingles.select(*keys, F.xxhash64(*(F.col("s")[f"w{k}"] for k in range(shingle_words))).alias("hash")).groupBy(
        *keys, F.shiftrightunsigned("hash", 64 - BIN_BITS).cast("int").alias("bin")).agg(F.min("hash").alias("hash"))
    low = F.col("hash").bitwiseAND((1 << STORED_BITS) - 1).cast("int")
    filled = smallest.groupBy(*keys).agg(F.collect_list(F.struct("bin", low.alias("low"))).alias("bins"))
    every = F.sequence(F.lit(0), F.lit(BINS - 1))
    by_bin = filled.select(*keys, _once(F.map_from_entries("bins")).alias("filled"))
    slots = by_bin.select(*keys, "filled", _once(F.transform(every, lambda b: F.element_at("filled", b))).alias("slots"))

    def value(bin_: Column) -> Column:
        tries = (F.get("slots", F.pmod(F.xxhash64(bin_, F.lit(k)), F.lit(BINS)).cast("int")) for k in range(PROBES))
        # Where hardly any bin is filled, the tries may all miss: rank the filled ones instead.
        nearest = F.array_min(F.transform(F.map_keys("filled"), lambda b: F.struct(F.xxhash64(bin_, b), b.alias("bin"))))
        return F.coalesce(F.get("slots", bin_), *tries, F.element_at("filled", nearest["bin"]))

    digits = F.transform(every, lambda b: F.lpad(F.lower(F.hex(value(b))), STORED_BITS // 4, "0"))
    return slots.select(*keys, F.array_join(digits, "").alias("fingerprint"))


def _once(value: Column) -> Column:
    """The value as a column of its own, which later lambdas read without computing it again."""
    return F.explode(F.array(value))


def likeness(one: str, other: str) -> Column:
    """Estimated share of common shingles (Jaccard) of two fingerprints, from 0 to 1."""
    width = STORED_BITS // 4
    equal = [(F.substring(one, k * width + 1, width) == F.substring(other, k * width + 1, width)).cast("int")
             for k in range(BINS)]
    chance = 2.0 ** -STORED_BITS
    total = equal[0]
    for bin_ in equal[1:]:
        total = total + bin_
    return F.greatest((total / BINS - chance) / (1 - chance), F.lit(0.0))


def next_ids(ids: DataFrame) -> DataFrame:
    """(id, size, next_id) for columns id and size; the last id leads to the first.

    Ids are ordered within ranges of values, and ranges among themselves, so no
    task holds all of them.  Each id occurs once.
    """
    low, high, rows = ids.agg(F.min("id"), F.max("id"), F.count("id")).first()
    if not rows:
        return ids.withColumn("next_id", F.col("id"))
    width = max(1, (high - low + 1) * BLOCK_ROWS // rows)
    ranged = ids.withColumn("range", F.floor((F.col("id") - low) / width))
    firsts = ranged.groupBy("range").agg(F.min("id").alias("first")).select(
        F.col("range").alias("of"), F.lead("first", 1, low).over(Window.orderBy("range")).alias("after"))
    within = F.lead("id").over(Window.partitionBy("range").orderBy("id"))
    return ranged.withColumn("next_id", within).join(firsts, F.col("range") == F.col("of")).select(
        "id", "size", F.coalesce("next_id", "after").alias("next_id"))


def fingerprinted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, and how alike they and its successor are.

    The edited copy ends in the beginning of the next document, which replaces
    a quarter of the text.  Documents without an id have no successor and are
    left out.
    """
    ensure_checkpoint_dir(spark)
    # The filter stands here so that both joins below share one shuffle of the texts.
    docs = read_table(spark, data_dir, "documents").where("doc_id is not null").select(
        "doc_id", F.coalesce("text", F.lit("")).alias("text"))
    order = next_ids(docs.select(F.col("doc_id").alias("id"), F.length("text").alias("size"))).checkpoint()
    # Each document hands its beginning to the one before it.
    wanted = order.select(F.col("next_id").alias("of"), F.col("id").alias("before"), F.expr("size div 4").alias("part"))
    handed = docs.join(wanted, F.col("doc_id") == F.col("of"), "left").select(
        F.col("before").alias("to"), F.expr("substring(text, 1, int(part))").alias("new_end"), F.col("part").alias("cut"))
    edited = docs.join(handed, F.col("doc_id") == F.col("to"), "left").select(
        "doc_id", "text", F.concat(F.expr("substring(text, 1, int(length(text) - cut))"), "new_end").alias("edited"))
    both = edited.select("doc_id", F.posexplode(F.array("text", "edited")).alias("version", "text"))
    prints = fingerprints(both, ["doc_id", "version"]).groupBy("doc_id").agg(
        F.max(F.when(F.col("version") == 0, F.col("fingerprint"))).alias("fingerprint"),
        F.max(F.when(F.col("version") == 1, F.col("fingerprint"))).alias("edited_fingerprint"))
    digests = edited.select("doc_id", F.length("text").cast("long").alias("n_chars"),
                            F.sha2(F.encode("edited", "UTF-8"), 256).alias("edited_sha256"))
    known = digests.join(prints, "doc_id").join(order.select(F.col("id").alias("doc_id"), "next_id"), "doc_id").checkpoint()
    following = known.select(F.col("doc_id").alias("next_id"), F.col("fingerprint").alias("next_fingerprint"))
    return known.join(following, "next_id").select(
        "doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
        likeness("fingerprint", "edited_fingerprint").alias("near_edited"),
        likeness("fingerprint", "next_fingerprint").alias("near_next"))
