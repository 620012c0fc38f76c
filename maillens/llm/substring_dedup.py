"""Remove word passages that stand earlier in the corpus.

The corpus is parsed relative to itself, in the manner of relative Lempel-Ziv
compression.  Its text is cut into reference blocks at places that the words
alone decide (the smallest hash of a short word group within each window), so
equal passages are cut alike wherever they lie.  Every block is indexed by a
hash of its words.  A document is factored greedily into blocks: one that also
stands earlier is a duplicate factor, and adjacent factors form one span.  At
the ends of a span the blocks agree in part only; there every window is
looked up by itself, so the result is the same as comparing all windows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from maillens.llm.word_arrays import (Words, after_row, quoted, slices, span_hashes, split_words, word_hashes)
from maillens.session import ensure_checkpoint_dir
from maillens.sources.tables import read_table

WINDOW_WORDS = 20
GROUP_WORDS = 5
SLICE_BYTES = 1 << 20
ENTRIES_AT_ONCE = 1 << 18

# What is known of an entry: its words stand earlier, or not yet.
OPEN, REPEATED = 0, 1
ENTRY_SCHEMA = "hash long, place long, doc long, start int, windows int, state int"
NAMES = ["hash", "place", "doc", "start", "windows", "state"]


def _first_smallest(values: np.ndarray, width: int) -> np.ndarray:
    """For each i, the first index of the smallest of values[i:i + width]."""
    best = np.arange(len(values))
    have = 1
    while have < width:
        step = min(have, width - have)
        left, right = best[:-step], best[step:]
        best = np.where(values[right] < values[left], right, left)
        have += step
    return best


def _blocks(words: Words, width: int) -> tuple[np.ndarray, ...]:
    """Reference blocks of a batch: hash, cutting place's hash, first word, number of windows."""
    hashes, doc = word_hashes(words), words.doc_of_word()
    n = len(hashes) - width + 1
    if n <= 0:
        return (np.zeros(0, np.uint64), np.zeros(0, np.uint64), np.zeros(0, int), np.zeros(0, int))
    group = min(GROUP_WORDS, width)
    at = np.arange(len(hashes) - group + 1)
    groups = span_hashes(hashes, at, at + group)
    cut = _first_smallest(groups, width - group + 1)
    whole = np.flatnonzero(doc[:n] == doc[width - 1:])
    opens = np.flatnonzero(np.diff(cut[whole], prepend=-1))
    first = whole[opens]
    last = whole[np.append(opens[1:], len(whole)) - 1] if len(whole) else first
    return span_hashes(hashes, first, last + width), groups[cut[first]], first, last - first + 1


def _windows(words: Words, blocks: list[np.ndarray], width: int) -> tuple[np.ndarray, ...]:
    """Single windows of the listed blocks, given per document as (start, windows) pairs."""
    sizes = np.array([len(b) for b in blocks])
    pairs = np.concatenate([b.reshape(-1, 2) for b in blocks])
    first = pairs[:, 0] + np.repeat(words.first[:-1], sizes // 2)
    count = pairs[:, 1]
    start = np.repeat(first - np.append(0, np.cumsum(count)[:-1]), count) + np.arange(count.sum())
    hashes = span_hashes(word_hashes(words), start, start + width)
    return hashes, hashes, start, np.ones(len(start), int)


def _settle(parts: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
    """One batch of entries; those that stand earlier within it are marked.

    Only the first of equal entries stays open, so that a passage in a third of
    all documents reaches the shuffle once per batch and not once per document.
    """
    found, place, doc, start, windows = (np.concatenate(x) for x in zip(*parts, strict=True))
    order = np.lexsort((start, doc, found))
    # A row that is stored twice gives equal entries; one of them is enough.
    copy = (np.diff(found[order], prepend=~found[order[:1]]) == 0) & (
        np.diff(doc[order], prepend=-1) == 0) & (np.diff(start[order], prepend=-1) == 0)
    order = order[~copy]
    found, place, doc, start, windows = (x[order] for x in (found, place, doc, start, windows))
    again = np.zeros(len(found), bool)
    again[1:] = found[1:] == found[:-1]
    # A settled entry needs no comparison, so it may go to any partition.
    place = np.where(again, found ^ (doc.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), place)
    columns = [found.view(np.int64), place.view(np.int64), doc, start.astype(np.int32),
               windows.astype(np.int32), again.astype(np.int32)]
    return pa.record_batch([pa.array(c) for c in columns], names=NAMES)


def _entries(batches: Iterator[pa.RecordBatch], width: int,
             find: Callable[[Words, pa.RecordBatch], tuple[np.ndarray, ...]]) -> Iterator[pa.RecordBatch]:
    """Entries of all documents that have an id and, if the column is there, spans.

    ``find`` gives hash, place, first word and windows of each entry.
    """
    parts, held = [], 0
    for batch in batches:
        for piece in slices(batch, "text", SLICE_BYTES):
            piece = piece.filter(pc.is_valid(piece.column("id")))
            if "spans" in piece.schema.names:
                piece = piece.filter(pc.is_valid(piece.column("spans")))
            if not piece.num_rows:
                continue
            words = split_words(piece.column("text"))
            found, place, first, count = find(words, piece)
            of = np.searchsorted(words.first, first, side="right") - 1
            ids = piece.column("id").to_numpy(zero_copy_only=False)
            parts.append((found, place, ids[of], first - words.first[of], count))
            held += len(found)
            if held >= ENTRIES_AT_ONCE:
                yield _settle(parts)
                parts, held = [], 0
    if held:
        yield _settle(parts)


def _compare(entries: DataFrame) -> DataFrame:
    """Mark entries that stand earlier; keep ``mixed`` ones, whose place has other blocks too."""
    same = Window.partitionBy("place")
    before = F.lag(F.struct("hash", "doc", "start")).over(same.orderBy("hash", "doc", "start"))
    earlier = (before["hash"] == F.col("hash")) & (
        (before["doc"] != F.col("doc")) | (before["start"] != F.col("start")))
    compared = entries.select(
        "doc", "start", "windows",
        ((F.col("state") == REPEATED) | F.coalesce(earlier, F.lit(False))).alias("repeated"),
        (F.min("hash").over(same) != F.max("hash").over(same)).alias("mixed"))
    return compared.where("repeated or mixed")


def _lists(entries: DataFrame) -> DataFrame:
    """The (start, windows) pairs of each document, as one flat array."""
    return entries.groupBy("doc").agg(F.flatten(F.collect_list(F.array("start", "windows"))).alias("spans"))


def repeated_spans(docs: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """(doc, start, windows): runs of windows whose words also start earlier.

    ``docs`` has columns id (long) and text, and any others.
    """
    ensure_checkpoint_dir(docs.sparkSession)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _entries(batches, window_words, lambda words, _: _blocks(words, window_words))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _entries(batches, window_words,
                        lambda words, piece: _windows(words, _arrays(piece.column("spans")), window_words))

    blocks = _compare(docs.mapInArrow(index, ENTRY_SCHEMA)).checkpoint()
    mixed = _lists(blocks.where("mixed and not repeated"))
    # All columns stay, so that this join and the last one share one shuffle of the texts.
    windows = docs.join(mixed, docs["id"] == mixed["doc"], "left").drop("doc")
    alone = _compare(windows.mapInArrow(look_up, ENTRY_SCHEMA)).where("repeated")
    return blocks.where("repeated").select("doc", "start", "windows").union(
        alone.select("doc", "start", "windows"))


def _arrays(column: pa.Array) -> list[np.ndarray]:
    offsets = column.offsets.to_numpy()
    values = column.values.to_numpy(zero_copy_only=False).astype(np.int64)
    return [values[a:b] for a, b in zip(offsets[:-1], offsets[1:], strict=True)]


def _without(words: Words, document: int, pairs: np.ndarray, width: int) -> tuple[int, bytes | None]:
    """Number of removed words of a document, and what is left of its text if any were."""
    low, high = words.first[document], words.first[document + 1]
    size = high - low
    edges = np.zeros(size + 1, np.int64)
    np.add.at(edges, np.minimum(pairs[::2], size), 1)
    np.add.at(edges, np.minimum(pairs[::2] + pairs[1::2] + width - 1, size), -1)
    removed = np.cumsum(edges)[:-1] > 0
    if not removed.any():
        return 0, None
    turns = np.flatnonzero(np.diff(removed, prepend=False, append=False)).reshape(-1, 2) + low
    limits = np.append(words.starts[low:high], words.ends[high - 1])
    cuts = limits[turns - low].ravel()
    kept = np.concatenate([limits[:1], cuts, limits[-1:]]).reshape(-1, 2)
    return int(removed.sum()), b"".join(words.data[i:j].tobytes() for i, j in kept)


def _kept(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """Each document's number of words, number removed, and text without them."""
    for batch in batches:
        for piece in slices(batch, "text", SLICE_BYTES):
            words = split_words(piece.column("text"))
            removed, texts = np.zeros(piece.num_rows, np.int64), piece.column("text").to_pylist()
            for i in np.flatnonzero(pc.is_valid(piece.column("spans")).to_numpy(zero_copy_only=False)):
                pairs = piece.column("spans")[int(i)].values.to_numpy().astype(np.int64)
                removed[i], left = _without(words, i, pairs, width)
                texts[i] = texts[i] if left is None else left.decode("utf-8", "surrogatepass")
            yield pa.record_batch([piece.column("row"), pa.array(np.diff(words.first), pa.int64()), pa.array(removed),
                                   pa.array(texts, pa.string())], names=["row", "n_words", "n_removed", "text"])


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                             window_words: int = WINDOW_WORDS) -> DataFrame:
    """Rows whose text lacks the passages that stand earlier, with n_words and n_removed.

    Words end at ASCII white space and are compared unchanged.  A window is
    ``window_words`` consecutive words of one document.  Each word covered by a
    window is removed if the same window starts earlier: in a document with a
    smaller id, or before it in the same document.  Windows are judged on the
    input, not on what is left.  White space between kept words stays; texts of
    which nothing is removed are returned as they are.

    Null and empty texts have no words; texts shorter than a window are kept.
    ``id_col`` holds integers that name a document once.  A row stored several
    times counts as one document, and each copy is returned.  If an id names
    several texts, word positions found in one are removed in all.  Rows with a
    null id keep all words and are not compared.  Other columns are carried
    along, but for n_words and n_removed, which are replaced.
    """
    carried = [c for c in docs.columns if c not in (text_col, "n_words", "n_removed")]
    named = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"),
                        F.struct(*map(quoted, carried)).alias("row"))
    spans = _lists(repeated_spans(named, window_words))
    joined = named.join(spans, named["id"] == spans["doc"], "left")
    schema = after_row(named, "n_words long, n_removed long, text string")
    cut = joined.mapInArrow(lambda batches: _kept(batches, window_words), schema)
    return cut.select("row.*", F.col("text").alias(text_col), "n_words", "n_removed")


def deduplicated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words, removed words and the SHA-256 of the kept words of every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    kept = remove_repeated_passages(docs)
    words = F.btrim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.encode(words, "UTF-8"), 256).alias("kept_sha256"))
