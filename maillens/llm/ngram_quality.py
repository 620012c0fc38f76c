"""Judge text quality by the perplexity of a Kneser-Ney character model.

For each language an interpolated modified Kneser-Ney model learns which
characters follow one another in trusted text.  Text that it finds more
surprising than nearly all trusted text of the same language is of low quality,
be it as a whole or in its most surprising stretch.

The model is a table of counts that grows with the trusted text and is spread
over all tasks.  Documents are dealt into blocks.  A block looks up each of its
distinct sequences once, so what meets the table is far smaller than the texts.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from maillens.llm.language_id import held_out
from maillens.llm.word_arrays import mix, slices
from maillens.session import ensure_checkpoint_dir
from maillens.sources.tables import read_table

# Characters of a sequence, as bytes of UTF-8; its code holds them and, above them, the number of the language.
ORDER = 5
LANGUAGE = 8 * ORDER
# The share of trusted texts within each limit.
TRUSTED_SHARE = 0.95
# A quantile of few texts is uncertain: two standard errors, in distances from the median, for one text.
UNCERTAINTY = 2.6
# Few texts may be alike by chance, so for its uncertainty this distance is at least such a share of the median.
LEAST_DISTANCE = 0.1
# Characters of a stretch, about eight words.
STRETCH = 48
SLICE_BYTES = 1 << 20
# Text of a block, and how many blocks' sequences a part of the table answers.
BLOCK_BYTES = 1 << 25
BLOCKS_PER_SHARD = 8


def _grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Codes of all n-grams of all texts, and where each text's start; blanks precede each text."""
    lead = b" " * (ORDER - 1)
    parts = [(text.as_py() or "").encode("utf-8", "surrogatepass") for text in texts]
    data = np.frombuffer(lead + lead.join(parts), np.uint8)
    codes = np.zeros(max(0, len(data) - ORDER + 1), np.int64)
    for k in range(ORDER):
        codes = codes << 8 | data[k:k + len(codes)]
    sizes = np.array([len(part) for part in parts])
    inside = np.repeat(np.arange(len(parts)), sizes)
    return codes[np.arange(sizes.sum()) + inside * (ORDER - 1)], np.append(0, np.cumsum(sizes))


def _summed(grams: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each distinct n-gram once, in ascending order, with the sum of its counts."""
    found, place = np.unique(grams, return_inverse=True)
    return found, np.bincount(place, counts, len(found)).astype(np.int64)


def _pieces(texts: pa.Table, languages: Sequence[str]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
    """Rows of about ``SLICE_BYTES`` of text, their n-grams, where each text's start, and the numbers of their languages (-1: none)."""
    for batch in texts.to_batches():
        for piece in slices(batch, "text", SLICE_BYTES):
            number = pc.fill_null(pc.index_in(piece.column("lang"), pa.array(languages, pa.string())), -1)
            yield piece, *_grams(piece.column("text")), number.to_numpy(zero_copy_only=False).astype(np.int64)


def _joined(table: pa.Table, column: str, kind: type) -> np.ndarray:
    """The numbers in all rows of a binary column, one after the other."""
    return np.frombuffer(b"".join(table[column].to_pylist()), kind)


def _steps(grams: np.ndarray) -> bytes:
    """Ascending n-grams as their differences, which are mostly small and take little room."""
    return np.diff(grams, prepend=0).tobytes()


def _of_steps(table: pa.Table) -> list[np.ndarray]:
    """The n-grams of each row of column grams."""
    return [np.cumsum(np.frombuffer(steps, np.int64)) for steps in table["grams"].to_pylist()] or [np.zeros(0, np.int64)]


def kneser_ney(grams: np.ndarray, counts: np.ndarray, single: np.ndarray, order: int = ORDER) -> np.ndarray:
    """Probability of the last character of each distinct n-gram after the others.

    ``grams`` has all n-grams that were counted and may have others, with a count
    of zero.  ``single`` is the probability of each last character by itself.
    """
    if order == 1:
        return single
    # Shorter sequences count after how many characters they occur.
    shorter, first, place = np.unique(grams & (1 << 8 * (order - 1)) - 1, return_index=True, return_inverse=True)
    lower = kneser_ney(shorter, np.bincount(place, counts > 0).astype(np.int64), single[first], order - 1)[place]
    n1, n2, n3, n4 = ((counts == k).sum() or 1 for k in range(1, 5))
    share = n1 / (n1 + 2 * n2)
    less = np.clip([0, 1 - 2 * share * n2 / n1, 2 - 3 * share * n3 / n2, 3 - 4 * share * n4 / n3], [0, 0.1, 0.1, 0.1], [0, 1, 2, 3])
    taken = less[np.minimum(counts, 3)]
    context = np.unique(grams >> 8, return_inverse=True)[1]
    total = np.bincount(context, counts)[context]
    known = np.maximum(total, 1)
    return np.where(total > 0, (counts - taken) / known + np.bincount(context, taken)[context] / known * lower, lower)


def count_grams(texts: DataFrame, trusted: DataFrame, languages: Sequence[str], shards: int) -> DataFrame:
    """(shard, block, grams, counts): the distinct n-grams of each block, with their counts in its trusted texts.

    ``texts`` has columns block, doc_id, lang and text, ``trusted`` block and doc_id.
    Texts in none of the languages are looked up in all of them.
    """
    def run(block: pa.Table, known: pa.Table) -> pa.Table:
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
        for piece, codes, starts, number in _pieces(block, languages):
            learned = pc.is_in(piece.column("doc_id"), value_set=known["doc_id"].combine_chunks(), skip_nulls=True)
            marks = np.repeat(number << LANGUAGE + 1 | learned.to_numpy(zero_copy_only=False), np.diff(starts))
            marked, n = np.unique((codes << 1 | marks)[marks >= 0], return_counts=True)
            found.append((marked >> 1, n * (marked & 1)))
            others = np.unique(codes[marks < 0])
            found += [(others | k << LANGUAGE, np.zeros(len(others), np.int64)) for k in range(len(languages)) if len(others)]
            if len(found) > 8:
                found = [_summed(*map(np.concatenate, zip(*found, strict=True)))]
        grams, counts = _summed(*map(np.concatenate, zip(*found, strict=True)))
        shard = (mix((grams >> 8).astype(np.uint64)) % np.uint64(shards)).astype(np.int64)
        rows = [(k, block["block"][0].as_py(), _steps(grams[shard == k]), counts[shard == k].astype(np.uint32).tobytes())
                for k in np.unique(shard).tolist()]
        return pa.Table.from_pylist([dict(zip(schema.names, row, strict=True)) for row in rows], schema)

    schema = pa.schema({"shard": pa.int64(), "block": pa.int64(), "grams": pa.binary(), "counts": pa.binary()})
    return texts.groupBy("block").cogroup(trusted.groupBy("block")).applyInArrow(run, "shard long, block long, grams binary, counts binary")


def train(counted: DataFrame) -> DataFrame:
    """(shard, gram, bits): how surprising the last character of each n-gram of ``count_grams`` is."""
    def total(shard: pa.Table) -> pa.Table:
        grams, counts = _summed(np.concatenate(_of_steps(shard)), _joined(shard, "counts", np.uint32))
        return pa.table({"shard": np.full(len(grams), shard["shard"][0].as_py()), "gram": grams, "n": counts})

    def fit(table: pa.Table) -> pa.Table:
        chance = kneser_ney(*(table[name].to_numpy() for name in ("gram", "n", "single")))
        return pa.table({"shard": table["shard"], "gram": table["gram"], "bits": (-np.log2(chance)).astype(np.float32)})

    counts = counted.groupBy("shard").applyInArrow(total, "shard long, gram long, n long").select(
        "*", F.shiftright("gram", LANGUAGE).alias("language"), F.shiftright("gram", 8).bitwiseAND(255).alias("before"),
        F.col("gram").bitwiseAND(255).alias("last"))
    kinds = counts.groupBy("language", "last").agg(F.count_distinct(F.when(F.col("n") > 0, F.col("before"))).alias("kinds"))
    single = kinds.select("language", "last", (
        (F.col("kinds") + 1) / (F.sum("kinds").over(Window.partitionBy("language")) + 256)).alias("single"))
    # Sequences that share the character before the last need no others for their probabilities.
    return counts.join(F.broadcast(single), ["language", "last"]).groupBy("language", "before").applyInArrow(
        fit, "shard long, gram long, bits float")


def look_up(counted: DataFrame, model: DataFrame) -> DataFrame:
    """(block, grams, bits): what ``model`` says of the n-grams of each block."""
    def run(asked: pa.Table, known: pa.Table) -> pa.Table:
        order = np.argsort(known["gram"].to_numpy())
        grams, bits = known["gram"].to_numpy()[order], known["bits"].to_numpy()[order].astype(np.float16)
        found = [bits[np.searchsorted(grams, wanted)].tobytes() for wanted in _of_steps(asked)][:asked.num_rows]
        return pa.table({"block": asked["block"], "grams": asked["grams"], "bits": pa.array(found, pa.binary())})

    return counted.groupBy("shard").cogroup(model.groupBy("shard")).applyInArrow(run, "block long, grams binary, bits binary")


def surprise(bits: np.ndarray) -> tuple[float, float]:
    """Perplexity of a whole text and of its most surprising stretch, from the bits of its n-grams."""
    sums = np.append(0.0, np.cumsum(bits, dtype=np.float64))
    size = min(STRETCH, len(bits))
    return 2.0 ** (sums[-1] / len(bits)), 2.0 ** ((sums[size:] - sums[:-size]).max() / size)


def with_perplexity(docs: DataFrame, trusted_ids: DataFrame) -> DataFrame:
    """(doc_id, lang, perplexity, peak) of each row's whole text and its most surprising stretch.

    The models are learned from the documents of ``trusted_ids``.  Texts in a
    language without a model, or without a language, are measured by the model
    that suits them best.  Null and empty texts, and all texts if there is no
    model, have no perplexity.
    """
    kind = docs.schema["doc_id"].dataType
    rows = docs.select("doc_id", F.col("lang").cast("string"), F.col("text").cast("string"))
    ids = trusted_ids.select(F.col("doc_id").cast(kind)).distinct()
    # Trusted ids grow with the corpus, so they are never broadcast, whatever their estimated size.
    sizes = rows.select("doc_id", "lang", F.octet_length("text").alias("size"))
    learned = sizes.where("size > 0 and lang is not null").join(ids.hint("merge"), "doc_id", "left_semi")
    languages = sorted(row.lang for row in learned.select("lang").distinct().collect())
    blocks = (sizes.agg(F.sum("size")).first()[0] or 0) // BLOCK_BYTES + 1

    def score(block: pa.Table, answers: pa.Table) -> pa.Table:
        grams, bits = np.concatenate(_of_steps(answers)), _joined(answers, "bits", np.float16)
        order = np.argsort(grams)
        grams, bits = grams[order], bits[order]
        out = []
        for _, codes, starts, number in _pieces(block, languages):
            own = bits[np.searchsorted(grams, codes | np.repeat(np.maximum(number, 0) << LANGUAGE, np.diff(starts)))] if languages else codes
            for k, (start, stop) in enumerate(zip(starts, starts[1:])):
                tables = [own[start:stop]] if number[k] >= 0 else (
                    bits[np.searchsorted(grams, codes[start:stop] | n << LANGUAGE)] for n in range(len(languages)))
                out.append(min(map(surprise, tables), default=(None, None)) if stop > start else (None, None))
        whole, peak = zip(*out, strict=True) if out else ((), ())
        return pa.table({"doc_id": block["doc_id"], "lang": block["lang"], "perplexity": pa.array(whole, pa.float64()),
                         "peak": pa.array(peak, pa.float64())})

    block = F.pmod(F.xxhash64("doc_id"), F.lit(blocks)).alias("block")
    # The texts are moved once: both steps that read them take the same blocks.
    texts = rows.select(block, "*").repartition(2 * blocks, "block")
    counted = count_grams(texts, ids.select(block, "*"), languages, blocks // BLOCKS_PER_SHARD + 1).repartition("shard")
    answers = look_up(counted, train(counted))
    return texts.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        score, f"doc_id {kind.simpleString()}, lang string, perplexity double, peak double")


def judge_quality(docs: DataFrame, trusted_ids: DataFrame, trusted_share: float = TRUSTED_SHARE) -> DataFrame:
    """(doc_id, lang, perplexity, limit, peak, peak_limit, keep) of each document.

    ``trusted_ids`` lists the doc_id of trusted documents, from which each
    language's model and limits are learned: the model from four fifths of them,
    the limits from the rest, which the model has not seen.  A limit is the
    ``trusted_share`` quantile of these, and higher by its uncertainty if they
    are few.  A document is kept if neither its perplexity nor that of its most
    surprising stretch, ``peak``, is above its limit.  Documents without a
    perplexity or a limit are kept.  Repeated rows are judged alike.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    ids = trusted_ids.select("doc_id").distinct()
    scored = with_perplexity(docs, ids.where(~held_out())).checkpoint()

    def limit(column: str) -> Column:
        middle, high = (F.percentile_approx(column, share, 10_000) for share in (0.5, trusted_share))
        return high + F.greatest(high - middle, middle * LEAST_DISTANCE) * UNCERTAINTY / F.sqrt(F.count(column))

    limits = scored.join(ids.where(held_out()), "doc_id", "left_semi").groupBy(F.col("lang").alias("of")).agg(
        limit("perplexity").alias("limit"), limit("peak").alias("peak_limit"))
    within = (F.col("perplexity") <= F.col("limit")) & (F.col("peak") <= F.col("peak_limit"))
    return scored.join(limits, F.col("lang").eqNullSafe(F.col("of")), "left").select(
        "doc_id", "lang", "perplexity", "limit", "peak", "peak_limit", F.coalesce(within, F.lit(True)).alias("keep"))


def judged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Perplexity and verdict of every document; those labelled good and not toxic are trusted."""
    trusted = read_table(spark, data_dir, "labels").where("quality = 1 and toxic = 0")
    return judge_quality(read_table(spark, data_dir, "documents"), trusted)
