"""Words of whole Arrow text columns as flat numpy arrays.

Texts of a batch lie back to back in one UTF-8 buffer.  Word limits and word
hashes are computed over that buffer at once, without a Python object per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Bytes that end a word: space and the controls \t \n \v \f \r.
SPACES = bytes([0x20, *range(0x09, 0x0E)])
IS_WORD_BYTE = np.array([b not in SPACES for b in range(256)])

# Odd multipliers of the rolling hashes over bytes and over words.
BYTE_BASE = 0x9E3779B97F4A7C15
WORD_BASE = 0xC2B2AE3D27D4EB4F


@dataclass
class Words:
    """Words of a batch; word i of the batch is ``data[starts[i]:ends[i]]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray  # index of each document's first word, plus the total

    def doc_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def quoted(name: str) -> str:
    """A column's name as an expression, whatever characters it has."""
    return "`" + name.replace("`", "``") + "`"


def after_row(rows: DataFrame, columns: str) -> StructType:
    """The schema of column ``row`` of ``rows``, followed by further columns."""
    return StructType([rows.schema["row"], *StructType.fromDDL(columns).fields])


def carried(columns: list[str], text_col: str) -> list[Column]:
    """Columns that went through an Arrow step as its ``text`` and a struct ``row`` of the others."""
    return [F.col("text" if c == text_col else f"row.{quoted(c)}").alias(c) for c in columns]


def slices(batch: pa.RecordBatch, column: str, max_bytes: int) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows of about ``max_bytes`` of text each."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    block = (np.cumsum(sizes, dtype=np.int64) - sizes) // max_bytes
    cuts = np.flatnonzero(np.diff(block, prepend=-1))
    for start, stop in zip(cuts, [*cuts, batch.num_rows][1:], strict=True):
        yield batch.slice(start, stop - start)


def split_words(texts: pa.Array) -> Words:
    """Words (runs of bytes other than white space) of each text; null has none."""
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    base = bounds[0] if len(bounds) else 0
    size = int(bounds[-1] - base) if len(bounds) else 0
    data = np.frombuffer(data, np.uint8, size, int(base)) if size else np.zeros(0, np.uint8)
    bounds = bounds - base
    inside = IS_WORD_BYTE[data]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    edge = bounds[1:-1][(bounds[1:-1] > 0) & (bounds[1:-1] < size)]
    opens[edge] = inside[edge]
    closes[edge - 1] = inside[edge - 1]
    starts = np.flatnonzero(opens)
    return Words(data, starts, np.flatnonzero(closes) + 1, np.searchsorted(starts, bounds))


@lru_cache(maxsize=8)
def _powers(base: int, bits: int) -> np.ndarray:
    """base**0, base**1, ... modulo 2**64, for 2**bits places."""
    out = np.full(1 << bits, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def _span_sums(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int) -> np.ndarray:
    """Polynomial hash of values[start:end] per span, the same wherever the span lies."""
    bits = max(16, int(len(values)).bit_length())
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _powers(base, bits)[:len(values)], out=sums[1:])
    return (sums[ends] - sums[starts]) * _powers(pow(base, -1, 1 << 64), bits)[starts]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every input bit reaches every output bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def word_hashes(words: Words) -> np.ndarray:
    """A 64-bit hash of each word."""
    return mix(_span_sums(words.data.astype(np.uint64) + np.uint64(1), words.starts, words.ends,
                          BYTE_BASE))


def span_hashes(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word sequence hashes[start:end]."""
    return mix(_span_sums(hashes, starts, ends, WORD_BASE))
