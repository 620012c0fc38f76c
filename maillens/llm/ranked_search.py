"""Find the documents that match each of many texts best, by their rare terms.

Documents are indexed in shards.  A shard lists for each term the documents that
hold it, and how often.  Once the term counts of the whole corpus are known, every
list is sorted by impact: what the term adds to a document's score.

The search reads the lists of a query's terms from the top, all in step.  What was
read of a document is the lower end of its score; what its unread lists could still
add at most is the upper end.  Reading ends when no other document can reach the
best ones and their scores are exact.  No document is ever looked up by itself.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from maillens.llm.word_arrays import slices, split_words, word_hashes
from maillens.session import scratch_path
from maillens.sources.tables import read_table

TOP = 10
SLICE_BYTES = 1 << 20
SHARD_BYTES = 1 << 24
QUERY_BYTES = 1 << 22
FIRST_READ = 64

# Letters and digits make up terms, and so does everything beyond ASCII; capitals count as small letters.
TERM_BYTE = np.array([ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(128)] + list(range(128, 256)), np.uint8)


def with_terms(batch: pa.RecordBatch) -> pa.RecordBatch:
    """The batch with texts as terms between blanks; null becomes empty."""
    texts = pc.fill_null(batch.column("text").cast(pa.large_binary()), b"")
    _, offsets, data = texts.buffers()
    data = pa.py_buffer(TERM_BYTE[np.frombuffer(data or b"", np.uint8)])
    folded = pa.Array.from_buffers(pa.large_binary(), len(texts), [None, offsets, data], offset=texts.offset)
    return pa.record_batch([batch.column("id"), folded], names=["id", "text"])


def query_terms(queries: pa.RecordBatch) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
    """Sorted hashes of all terms, and for each query its terms' numbers and how often it has them."""
    words = split_words(with_terms(queries).column("text"))
    terms, number = np.unique(word_hashes(words), return_inverse=True)
    return terms, [np.unique(number[a:b], return_counts=True) for a, b in zip(words.first[:-1], words.first[1:], strict=True)]


INDEX_DDL = "ids array<long>, sizes array<long>, terms array<int>, docs array<int>, counts array<int>"
INDEX = pa.schema([("ids", pa.list_(pa.int64())), ("sizes", pa.list_(pa.int64())), ("terms", pa.list_(pa.int32())),
                   ("docs", pa.list_(pa.int32())), ("counts", pa.list_(pa.int32()))])


def index_documents(batches: Iterator[pa.RecordBatch], terms: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Shards of documents: ids, numbers of terms, and (term, document, count) for the given terms."""
    def shard() -> pa.RecordBatch:
        columns = [np.concatenate(x) for x in zip(*parts, strict=True)]
        return pa.record_batch([pa.array([c], kind) for c, kind in zip(columns, INDEX.types, strict=True)], schema=INDEX)

    parts, held, docs = [], 0, 0
    for batch in batches:
        for piece in slices(with_terms(batch), "text", SLICE_BYTES):
            words = split_words(piece.column("text"))
            hashes, sizes = word_hashes(words), np.diff(words.first)
            at = np.minimum(np.searchsorted(terms, hashes), len(terms) - 1)
            known = np.flatnonzero(terms[at] == hashes) if len(terms) else np.zeros(0, np.int64)
            pairs, counts = np.unique(at[known] * len(sizes) + words.doc_of_word()[known], return_counts=True)
            parts.append((piece.column("id").to_numpy(zero_copy_only=False), sizes, pairs // len(sizes), docs + pairs % len(sizes), counts))
            held, docs = held + len(words.data), docs + len(sizes)
            if held >= SHARD_BYTES:
                yield shard()
                parts, held, docs = [], 0, 0
    if parts:
        yield shard()


def best_of_lists(start: np.ndarray, end: np.ndarray, weight: np.ndarray, doc: np.ndarray, gain: np.ndarray, ids: np.ndarray,
                  top: int) -> tuple[np.ndarray, np.ndarray]:
    """Documents with the ``top`` highest sums over several lists, and those sums, best first.

    List k is doc[start[k]:end[k]], each with its ``gain``, largest first; a gain
    counts ``weight[k]`` times.  Equal sums are ranked by id.
    """
    low = np.zeros(len(ids), np.int64)
    seen = np.zeros((len(start), len(ids)), bool)
    at, size, unread = start.copy(), FIRST_READ, np.ones(len(start), bool)
    while True:
        step = np.where(unread, np.minimum(size, end - at), 0)
        of = np.repeat(np.arange(len(at)), step)
        read = np.repeat(at - np.append(0, np.cumsum(step)[:-1]), step) + np.arange(len(of))
        np.add.at(low, doc[read], weight[of] * gain[read])
        seen[of, doc[read]] = True
        at, size = at + step, size * 4
        # What a document that was not met in a list can still gain there.
        ahead = np.where(at < end, weight * gain[at - 1], 0)
        least = np.partition(low, -top)[-top] if len(low) > top else 0
        may_win = np.flatnonzero(low + ahead.sum() >= max(1, least))
        missing = ~seen[:, may_win] & (ahead > 0)[:, None]
        may_win = may_win[low[may_win] + ahead @ missing >= max(1, least)]
        unread = (ahead > 0) & ~seen[:, may_win].all(axis=1)
        if not unread.any():
            found = may_win[np.lexsort((ids[may_win], -low[may_win]))][:top]
            return found, low[found]


def search_shard(shard: dict, queries: list[tuple[np.ndarray, np.ndarray]], weights: np.ndarray, n_docs: int, n_terms: int,
                 top: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(query number, ids, scores) of the best documents of a shard for each query that has any."""
    ids, sizes, terms, docs, counts = (shard[name] for name in INDEX.names)
    length = 25 + 75 * sizes * n_docs // max(1, n_terms)
    gain = 1_000_000_000 * counts // (1000 * counts + 8 * length[docs])
    order = np.lexsort((-gain, terms))
    docs, gain = docs[order], gain[order]
    limits = np.searchsorted(terms[order], np.arange(len(weights) + 1))
    for number, (of, repeats) in enumerate(queries):
        of, repeats = (x[(limits[of] < limits[of + 1]) & (weights[of] > 0)] for x in (of, repeats))
        if len(of):
            found, scores = best_of_lists(limits[of], limits[of + 1], repeats * weights[of], docs, gain, ids, top)
            yield number, ids[found], scores


def rank_documents(docs: DataFrame, queries: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   query_id_col: str = "item_id", query_text_col: str = "text", top: int = TOP) -> DataFrame:
    """(query id, rank, id, score) of the ``top`` best documents for each query.

    Terms are runs of ASCII letters, digits and characters beyond ASCII, in small
    ASCII letters.  A term weighs floor(1000 ln((2N + 2) / (2df + 1))) for N documents
    with terms, df of them with this one.  It adds weight * (10^9 tf div (1000 tf + 8m))
    for each time it stands in the query, with tf its count in the document and m
    = 25 + 75 * the document's terms * N div all terms.  Equal scores are ranked by id.

    Queries are searched in blocks of some megabytes of text; each block reads the
    documents once.  Null and empty texts have no terms and match nothing.  Each
    row is a document, or a query, of its own, so copies rank next to each other,
    but queries that share an id are ranked together.  A null id comes last.
    Other columns are not read.
    """
    spark = docs.sparkSession

    def named(table: DataFrame, key: str, text: str) -> DataFrame:
        quoted = ["`" + c.replace("`", "``") + "`" for c in (key, text)]
        return table.select(F.col(quoted[0]).alias("id"), F.col(quoted[1]).cast("string").alias("text"))

    texts = named(docs, id_col, text_col).withColumn("id", F.coalesce(F.col("id").cast("long"), F.lit(NO_ID)))
    asked = named(queries, query_id_col, query_text_col)
    blocks = (asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // QUERY_BYTES + 1
    found = [_rank_block(texts, asked.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block), top) for block in range(blocks)]
    all_found = found[0]
    for more in found[1:]:
        all_found = all_found.union(more)
    best = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    ranked = all_found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    return ranked.select(F.col("query").alias(query_id_col), "rank", F.nullif("id", F.lit(NO_ID)).alias(id_col), "score")


NO_ID = (1 << 63) - 1


def _rank_block(texts: DataFrame, block: DataFrame, top: int) -> DataFrame:
    """(query, id, score): the best documents of each shard for a block of queries."""
    spark = texts.sparkSession
    asked = block.toArrow().combine_chunks()
    keys = asked.column("id").to_pylist()
    terms, queries = query_terms(pa.record_batch([asked.column(c).combine_chunks() for c in ("id", "text")], names=["id", "text"]))
    path = scratch_path(spark, "term-index")
    texts.mapInArrow(lambda batches: index_documents(batches, terms), INDEX_DDL).write.parquet(path)
    index = spark.read.parquet(path)
    n_docs, n_terms = index.select(F.explode("sizes").alias("n")).agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    # One number for each term of the block.
    held = np.zeros(len(terms), np.int64)
    counted = index.select(F.explode("terms").alias("term")).groupBy("term").count().toArrow()
    held[counted["term"].to_numpy()] = counted["count"].to_numpy()
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for df in held.tolist()], np.int64)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                shard = {name: batch.column(name)[row].values.to_numpy().astype(np.int64) for name in INDEX.names}
                for number, ids, scores in search_shard(shard, queries, weights, n_docs, n_terms, top):
                    yield pa.record_batch([pa.array([number] * len(ids), pa.int32()), pa.array(ids), pa.array(scores)],
                                          names=["number", "id", "score"])

    scored = index.mapInArrow(search, "number int, id long, score long")
    names = spark.createDataFrame(list(enumerate(keys)), f"number int, query {block.schema['id'].dataType.simpleString()}")
    return scored.join(F.broadcast(names), "number").select("query", "id", "score")


def documents_for_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return rank_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
