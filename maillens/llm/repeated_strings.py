"""Remove byte strings of a given length that stand more than once in the corpus.

A Burrows-Wheeler transform of the whole corpus would not fit into one task, so
the corpus is first cut into pieces at anchors: of the short hashes within each
string of ``length`` bytes the smallest one is its anchor, and a piece holds the
successive strings with one anchor.  Equal strings have equal anchors at equal
distances, so only pieces of one anchor need comparing, and only anchors that
occur again are looked at.

Their pieces form collections of many short documents.  A collection's transform
is built column by column, from the right: each round puts one more byte in front
of every piece, and brings the pieces' sorted order and their common prefixes up to
date.  The columns lie in a file and are read one after another, so memory grows
with the number of pieces only, not with their text.  Pieces are aligned at their
anchors, hence the transform is positional: a round compares strings at the same
distance from the anchor, which is where equal ones are.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from maillens.llm.word_arrays import BYTE_BASE, mix, slices, span_hashes
from maillens.session import scratch_path
from maillens.sources.tables import read_table

STRING_BYTES = 200
ANCHOR_BYTES = 32
SLICE_BYTES = 1 << 20
PLACES_AT_ONCE = 1 << 17
PIECES_AT_ONCE = 1 << 16

# ``copies`` counts equal pieces met so far; SETTLED places are known to be repeated.
PLACE_SCHEMA = "anchor long, piece long, check long, doc long, start long, lead int, strings int, copies int"
SETTLED = 0


def _parts(batch: pa.RecordBatch, length: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Bytes of about SLICE_BYTES at a time: data, bounds of its parts, their ids and offsets.

    A longer text gives several parts, which overlap so that each string lies in one.
    """
    for piece in slices(batch, "text", SLICE_BYTES):
        ids = piece.column("id").to_numpy(zero_copy_only=False)
        texts = [memoryview(t.as_buffer()) if t.is_valid else memoryview(b"") for t in piece.column("text")]
        if len(texts) == 1 and len(texts[0]) > 2 * SLICE_BYTES:
            for offset in range(0, len(texts[0]) - length + 1, SLICE_BYTES):
                data = np.frombuffer(texts[0][offset:offset + SLICE_BYTES + length - 1], np.uint8)
                yield data, np.array([0, len(data)]), ids, np.array([offset])
        else:
            bounds = np.append(0, np.cumsum([len(t) for t in texts]))
            yield np.frombuffer(b"".join(texts), np.uint8), bounds, ids, np.zeros(len(ids), np.int64)


def _pieces(data: np.ndarray, bounds: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Anchor's hash, first string, distance to the anchor and number of strings of each piece."""
    size = min(ANCHOR_BYTES, length)
    if len(data) < length:
        return tuple(np.zeros(0, t) for t in (np.uint64, np.int64, np.int64, np.int64))
    at = np.arange(len(data) - size + 1)
    hashes = span_hashes(data.astype(np.uint64) + np.uint64(1), at, at + size)
    # The leftmost of equal hashes comes first, as a position fills the lower half.
    least = (hashes & np.uint64(0xFFFFFFFF00000000)) | at.astype(np.uint64)
    have, width = 1, length - size + 1
    while have < width:
        step = min(have, width - have)
        least = np.minimum(least[:-step], least[step:])
        have += step
    anchor = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    sizes = np.diff(bounds)
    room = np.maximum(sizes - length + 1, 0)
    whole = np.repeat(bounds[:-1] - np.append(0, np.cumsum(room)[:-1]), room) + np.arange(room.sum())
    opens = np.flatnonzero(np.diff(anchor[whole], prepend=-1))
    first = whole[opens]
    count = np.diff(np.append(opens, len(whole)))
    return hashes[anchor[first]], first, anchor[first] - first, count


def _places(parts: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
    """One row per distinct piece, with its number, and one per run of further copies.

    So a text in a third of all rows reaches the shuffle once per batch.
    """
    anchor, piece, check, doc, start, lead, strings = (np.concatenate(x) for x in zip(*parts, strict=True))
    order = np.lexsort((start, doc, check, piece, anchor))
    anchor, piece, check, doc, start, lead, strings = (
        x[order] for x in (anchor, piece, check, doc, start, lead, strings))
    new = np.ones(len(order), bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (piece[1:] != piece[:-1]) | (check[1:] != check[:-1])
    copies = np.diff(np.append(np.flatnonzero(new), len(order)))
    again = np.flatnonzero(~new)
    again = again[np.lexsort((start[again], doc[again]))]
    run = np.ones(len(again), bool)
    run[1:] = (doc[again[1:]] != doc[again[:-1]]) | (start[again[1:]] > start[again[:-1]] + strings[again[:-1]])
    heads = np.flatnonzero(run)
    ends = again[np.append(heads[1:], len(again)) - 1] if len(again) else again
    heads = again[heads]
    blank = np.zeros(len(heads), np.uint64)
    # A settled place needs no comparison, so it may go to any partition.
    anywhere = mix(doc[heads].astype(np.uint64) + start[heads].astype(np.uint64))
    columns = [np.concatenate(pair) for pair in (
        (anchor[new], anywhere), (piece[new], blank), (check[new], blank), (doc[new], doc[heads]),
        (start[new], start[heads]), (lead[new], lead[heads]),
        (strings[new], start[ends] + strings[ends] - start[heads]), (copies, np.full(len(heads), SETTLED)))]
    types = [np.int64, np.int64, np.int64, np.int64, np.int64, np.int32, np.int32, np.int32]
    return pa.record_batch([pa.array(c.astype(t)) for c, t in zip(columns, types, strict=True)],
                           names=[f.split()[0] for f in PLACE_SCHEMA.split(", ")])


def find_places(docs: DataFrame, length: int) -> DataFrame:
    """Places of pieces whose anchor occurs again, with the number of ``others`` and all ``copies``.

    ``one`` marks the place from which a piece's text is taken if it must be
    compared: one of each piece of an anchor that has several.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, found = [], 0
        for batch in batches:
            for data, bounds, ids, offsets in _parts(batch.filter(pc.is_valid(batch.column("id"))), length):
                anchor, first, lead, strings = _pieces(data, bounds, length)
                if not len(first):
                    continue
                wide = data.astype(np.uint64)
                part = np.searchsorted(bounds, first, side="right") - 1
                held.append((anchor, span_hashes(wide + np.uint64(1), first, first + strings + length - 1),
                             span_hashes(mix(wide + np.uint64(BYTE_BASE)), first, first + strings + length - 1),
                             ids[part], first - bounds[part] + offsets[part], lead, strings))
                found += len(first)
                if found >= PLACES_AT_ONCE:
                    yield _places(held)
                    held, found = [], 0
        if held:
            yield _places(held)

    same_anchor = Window.partitionBy("anchor")
    same_piece = Window.partitionBy("anchor", "piece", "check")
    in_order = same_piece.orderBy("doc", "start")
    return (docs.mapInArrow(run, PLACE_SCHEMA).repartition("anchor")  # serves all three windows
            .withColumn("one", F.row_number().over(in_order) == 1)
            .withColumn("of_piece", F.sum("copies").over(same_piece))
            .withColumn("of_anchor", F.sum("copies").over(same_anchor))
            .where((F.col("copies") == SETTLED) | (F.col("of_anchor") > 1))
            .withColumn("repeated", (F.col("copies") == SETTLED) | (F.col("of_piece") > 1))
            .withColumn("one", F.col("one") & (F.col("copies") != SETTLED) & (F.col("of_piece") < F.col("of_anchor")))
            .select("anchor", "doc", "start", "lead", "strings", "repeated", "one"))


class Columns:
    """Aligned pieces of text, kept column by column in a file without a name."""

    def __init__(self, width: int):
        self.width, self.blocks, self.file = width, [], tempfile.TemporaryFile()

    def append(self, texts: list[bytes], left: np.ndarray) -> None:
        """Add pieces, the first byte of each standing in column ``left``."""
        block = np.zeros((len(texts), self.width), np.uint8)
        for row, text, at in zip(block, texts, left, strict=True):
            row[at:at + len(text)] = np.frombuffer(text, np.uint8)
        self.blocks.append((self.file.seek(0, 2), len(texts)))
        self.file.write(np.ascontiguousarray(block.T).tobytes())

    def read(self, column: int) -> np.ndarray:
        parts = []
        for offset, rows in self.blocks:
            self.file.seek(offset + column * rows)
            parts.append(np.frombuffer(self.file.read(rows), np.uint8))
        return np.concatenate(parts)


def shared_strings(columns: Columns, left: np.ndarray, right: np.ndarray, length: int,
                   ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Runs (piece, first column, number) of strings that another piece has in the same column.

    Piece i fills columns left[i] to right[i] - 1.  ``order`` holds the pieces
    sorted by their text from the current column on, and ``common`` the number of
    bytes that each has in common with the one before it.
    """
    order, common = np.zeros(0, np.int64), np.zeros(0, np.int32)
    until = np.zeros(len(left), np.int32)  # where the run of shared strings ends that is open now
    by_end = np.argsort(-right, kind="stable")
    ends = -right[by_end]
    for column in range(int(right.max(initial=0)) - 1, int(left.min(initial=0)) - 2, -1):
        # Pieces that end here come first, as nothing is known of them yet.
        fresh = by_end[np.searchsorted(ends, -column - 1):np.searchsorted(ends, -column - 1, side="right")]
        order = np.concatenate([fresh, order])
        common = np.concatenate([np.zeros(len(fresh), np.int32), common, np.zeros(1, np.int32)])
        common[len(fresh)] = 0
        now = np.flatnonzero(left[order] <= column)
        byte = columns.read(column)[order[now]] if len(now) else np.zeros(0, np.uint8)
        by_byte = np.argsort(byte, kind="stable")
        now, byte = now[by_byte], byte[by_byte]
        longer = np.zeros(len(now), np.int32)
        if len(now) > 1:
            least = np.minimum.reduceat(common, np.stack([now[:-1] + 1, now[1:] + 1], axis=1).ravel())[::2]
            longer[1:] = np.where(byte[1:] == byte[:-1], least + 1, 0)
        order, common = order[now], longer
        shared = common >= length
        shared[:-1] |= shared[1:]
        here = np.zeros(len(left), bool)
        here[order[shared]] = True
        closed = np.flatnonzero((until > 0) & ~here)
        if len(closed):
            yield closed, np.full(len(closed), column + 1), until[closed] - column - 1
            until[closed] = 0
        until[here & (until == 0)] = column + 1


def compare_pieces(pieces: DataFrame, length: int) -> DataFrame:
    """(doc, start, strings): strings of the pieces (anchor, doc, start, lead, data) that others share."""
    reach = length - min(ANCHOR_BYTES, length)  # an anchor starts at most this far behind its string

    def solve(columns: Columns, rows: list[tuple[np.ndarray, ...]]) -> Iterator[pa.RecordBatch]:
        doc, start, left, right = (np.concatenate(x) for x in zip(*rows, strict=True))
        for piece, first, count in shared_strings(columns, left, right, length):
            yield pa.record_batch([pa.array(doc[piece]), pa.array(start[piece] + first - left[piece]),
                                   pa.array(count.astype(np.int32))], names=["doc", "start", "strings"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns, rows, held, last = Columns(reach + length), [], 0, None
        for batch in filter(len, batches):
            anchors = batch.column("anchor").to_numpy()
            # A collection with enough pieces ends where the next anchor begins.
            rest = int(np.argmax(np.append(anchors != last, True))) if held >= PIECES_AT_ONCE else 0
            for piece in (batch.slice(0, rest), batch.slice(rest)):
                if piece.num_rows and held >= PIECES_AT_ONCE and piece.column("anchor")[0].as_py() != last:
                    yield from solve(columns, rows)
                    columns, rows, held = Columns(reach + length), [], 0
                texts = piece.column("data").to_pylist()
                left = reach - piece.column("lead").to_numpy().astype(np.int64)
                columns.append(texts, left)
                rows.append((piece.column("doc").to_numpy(), piece.column("start").to_numpy(), left,
                             left + np.array([len(t) for t in texts], np.int64)))
                held += len(texts)
            last = anchors[-1]
        if held:
            yield from solve(columns, rows)

    return pieces.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(run, "doc long, start long, strings int")


def _lists(places: DataFrame, *columns: str) -> DataFrame:
    return places.groupBy("doc").agg(F.collect_list(F.struct(*columns)).alias("places"))


def _texts_of_places(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """The bytes of each listed piece."""
    for batch in batches:
        for piece in slices(batch.filter(pc.is_valid(batch.column("places"))), "text", SLICE_BYTES):
            lists = piece.column("places")
            places = pa.RecordBatch.from_struct_array(lists.flatten())
            of = np.repeat(np.arange(len(lists)), pc.list_value_length(lists).to_numpy())
            start = places.column("start").to_numpy()
            end = start + places.column("strings").to_numpy() + length - 1
            texts = [memoryview(text.as_buffer()) for text in piece.column("text")]
            data = [bytes(texts[i][a:b]) for i, a, b in zip(of, start, end, strict=True)]
            yield pa.record_batch([places.column("anchor"), piece.column("id").take(pa.array(of)), places.column("start"),
                                   places.column("lead"), pa.array(data, pa.binary())],
                                  names=["anchor", "doc", "start", "lead", "data"])


def _cut(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Each text's number of bytes, removed bytes and removed runs, and the bytes left."""
    for batch in batches:
        for piece in slices(batch, "text", SLICE_BYTES):
            out = []
            for text, places in zip(piece.column("text"), piece.column("places"), strict=True):
                data = text.as_buffer().to_pybytes() if text.is_valid else b""
                if not places.is_valid:
                    out.append((len(data), 0, 0, data))
                    continue
                spans = pa.RecordBatch.from_struct_array(places.values)
                start = spans.column("start").to_numpy()
                order = np.argsort(start, kind="stable")
                start = start[order]
                end = np.maximum.accumulate(start + spans.column("strings").to_numpy()[order] + length - 1)
                opens = np.append(True, start[1:] > end[:-1])
                runs = np.stack([start[opens], end[np.append(opens[1:], True)]], axis=1).clip(max=len(data))
                runs = runs[runs[:, 0] < runs[:, 1]]
                edges = [0, *runs.ravel().tolist(), len(data)]
                left = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))
                out.append((len(data), len(data) - len(left), len(runs), left))
            size, removed, n, kept = zip(*out, strict=True)
            yield pa.record_batch([piece.column("row"), pa.array(size, pa.int64()), pa.array(removed, pa.int64()),
                                   pa.array(n, pa.int64()), pa.array(kept, pa.binary())],
                                  names=["row", "n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeated_strings(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                            length: int = STRING_BYTES) -> DataFrame:
    """Rows without their text, and with n_bytes, n_removed, n_spans and ``kept``, the bytes left.

    A byte is removed if a string of ``length`` bytes covers it that also starts
    anywhere else, be it in another document or in the same one; the two may
    overlap.  All strings are judged on the input.  ``n_spans`` counts the runs
    removed.  A run may begin or end within a character, so ``kept`` is binary.

    Null and empty texts have no bytes, and texts shorter than ``length`` keep
    all.  Each row is a document of its own, so rows stored twice repeat each
    other.  If an id names several texts, places found in one are removed in all.
    Rows with a null id keep their text and are not compared.  Other columns are
    carried along, whatever their names; those named like a new one are replaced.
    """
    new = ("n_bytes", "n_removed", "n_spans", "kept")
    others = [c for c in docs.columns if c not in (text_col, *new)]
    quoted = {c: F.col("`" + c.replace("`", "``") + "`") for c in docs.columns}
    named = docs.select(quoted[id_col].cast("long").alias("id"), quoted[text_col].cast("string").alias("text"),
                        F.struct(*[quoted[c].alias(f"c{i}") for i, c in enumerate(others)]).alias("row"))
    found = scratch_path(docs.sparkSession, "repeated-strings")
    find_places(named.select("id", "text"), length).write.parquet(found)
    places = docs.sparkSession.read.parquet(found)
    # All columns stay, so that this join and the last one share one shuffle of the texts.
    wanted = _lists(places.where("one"), "anchor", "start", "lead", "strings")
    texts = named.join(wanted, named["id"] == wanted["doc"], "left").select("id", "text", "row", "places")
    pieces = texts.mapInArrow(lambda batches: _texts_of_places(batches, length),
                              "anchor long, doc long, start long, lead int, data binary")
    repeated = _lists(places.where("repeated").select("doc", "start", "strings").union(compare_pieces(pieces, length)),
                      "start", "strings")
    joined = named.join(repeated, named["id"] == repeated["doc"], "left").select("id", "text", "row", "places")
    schema = f"row {named.schema['row'].dataType.simpleString()}, n_bytes long, n_removed long, n_spans long, kept binary"
    cut = joined.mapInArrow(lambda batches: _cut(batches, length), schema)
    return cut.select(*[F.col(f"row.c{i}").alias(c) for i, c in enumerate(others)], *new)


def documents_without_repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes, removed bytes, removed runs and the SHA-256 of what is left of every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeated_strings(docs).select("doc_id", "n_bytes", "n_removed", "n_spans",
                                                F.sha2("kept", 256).alias("kept_sha256"))
