"""Find benchmark passages in documents with one Aho-Corasick automaton.

Questions and answers are cut into windows of consecutive words, normalised,
and put into one automaton.  Each document is normalised the same way and read
once, whatever the number of windows; matches are mapped back to its words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from maillens.llm.word_arrays import carried, quoted
from maillens.session import ensure_checkpoint_dir
from maillens.sources.tables import read_table

WINDOW_WORDS = 10
# Benchmark text held in one automaton; a larger benchmark takes further passes.
AUTOMATON_BYTES = 16 << 20

# Lower-cases A-Z, keeps a-z, 0-9 and all bytes of non-ASCII characters, blanks the rest.
NORMAL_BYTES = bytes(b + 32 if 65 <= b <= 90 else
                     b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def normal_words(text: str | None) -> list[bytes]:
    """Lower-cased words: runs of letters, digits and non-ASCII characters."""
    return (text or "").encode("utf-8", "surrogatepass").translate(NORMAL_BYTES).split()


def _joined(words: list[bytes]) -> str:
    # One character per byte, so positions in the string are positions in bytes.
    return f" {b' '.join(words).decode('latin-1')} "


def build_automaton(items: list[tuple[str | None, str]], window_words: int) -> ahocorasick.Automaton | None:
    """Automaton of all items' windows; its values are (words, item ids)."""
    owners: dict[str, tuple[int, set]] = {}
    for item_id, text in items:
        words = normal_words(text)
        for i in range(max(1, len(words) - window_words + 1) if words else 0):
            window = words[i:i + window_words]
            owners.setdefault(_joined(window), (len(window), set()))[1].add(item_id)
    automaton = ahocorasick.Automaton()
    for window, value in owners.items():
        automaton.add_word(window, value)
    automaton.make_automaton()
    return automaton if owners else None


def find_windows(text: str | None, automaton: ahocorasick.Automaton | None) -> tuple[int, list[int], set]:
    """Number of words of a text, positions of its words inside a window, and the items found."""
    words = normal_words(text)
    joined = _joined(words)
    found = list(automaton.iter(joined)) if automaton and words else []
    if not found:
        return len(words), [], set()
    # A match ends at the blank after its last word.
    blanks = np.flatnonzero(np.frombuffer(joined.encode("latin-1"), np.uint8) == 32)
    ends = np.searchsorted(blanks, [end for end, _ in found])
    hit = np.zeros(len(words) + 1, np.int64)
    np.add.at(hit, ends, -1)
    np.add.at(hit, ends - np.array([n for _, (n, _) in found]), 1)
    items = set().union(*(owners for _, (_, owners) in found)) - {None}
    return len(words), np.flatnonzero(np.cumsum(hit)[:-1]).tolist(), items


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, text_col: str = "text",
                   item_col: str = "item_id", item_text_col: str = "text",
                   window_words: int = WINDOW_WORDS, keep: list[str] | None = None,
                   automaton_bytes: int = AUTOMATON_BYTES) -> DataFrame:
    """Rows with n_words, hit_words and hit_items; ``keep`` lists the columns carried along (all by default).

    ``hit_words`` are the positions of words inside any benchmark window,
    ``hit_items`` the ids, as sorted strings, of the items whose windows occur.
    A window is ``window_words`` consecutive words of an item; an item of fewer
    words is one window.  Items and documents without words (null, empty or
    without letters and digits) match nothing.  Items with a null id mark words
    but are not listed; an id that occurs twice is listed once.  Repeated rows
    are judged alike.  Columns of ``docs`` with the new names are replaced.

    One automaton holds ``automaton_bytes`` of benchmark text.  A larger
    benchmark is dealt into several, and documents are read once for each.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    items = benchmark.select(F.col(item_col).cast("string").alias("item"),
                             F.col(item_text_col).cast("string").alias("text")).where("text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = size // automaton_bytes + 1
    kept = [c for c in keep or docs.columns if c not in ("n_words", "hit_words", "hit_items")]
    found = docs.select(F.struct(*(quoted(c) for c in kept if c != text_col)).alias("row"), F.col(text_col).cast("string").alias("text"),
                        F.lit(0).cast("long").alias("n_words"), F.lit([]).cast("array<int>").alias("hit_words"),
                        F.lit([]).cast("array<string>").alias("hit_items"))
    for k in range(passes):
        part = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(passes)) == k).collect()
        scan = _scanner(docs.sparkSession.sparkContext.broadcast([tuple(x) for x in part]), window_words,
                        drop_text=k + 1 == passes and text_col not in kept)
        found = found.mapInArrow(scan, found.schema)
        if k + 1 < passes:
            found = found.checkpoint()
    return found.select(*carried(kept, text_col), "n_words", "hit_words", "hit_items")


def _scanner(items: Broadcast, window_words: int, drop_text: bool) -> Callable:
    """Adds the hits of some benchmark items to those found so far."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = build_automaton(items.value, window_words)
        for batch in batches:
            sizes, hits, owners = [], [], []
            for text, places, named in zip(*(batch.column(c) for c in ("text", "hit_words", "hit_items")), strict=True):
                n_words, more_places, more_named = find_windows(text.as_py(), automaton)
                sizes.append(n_words)
                hits.append(sorted({*places.as_py(), *more_places}))
                owners.append(sorted({*named.as_py(), *more_named}))
            texts = pa.nulls(batch.num_rows, pa.string()) if drop_text else batch.column("text")
            yield pa.record_batch(
                [batch.column("row"), texts, pa.array(sizes, pa.int64()), pa.array(hits, pa.list_(pa.int32())),
                 pa.array(owners, pa.list_(pa.string()))], names=batch.schema.names)

    return scan


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that benchmark items cover, and a digest of those items' ids."""
    hits = benchmark_hits(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"),
                          keep=["doc_id"])
    n_hit = F.size("hit_words").cast("long")
    return hits.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("hit_items").cast("long").alias("n_items"),
                       F.sha2(F.array_join("hit_items", ","), 256).alias("items_sha256"),
                       (n_hit > 0).alias("contaminated"))
