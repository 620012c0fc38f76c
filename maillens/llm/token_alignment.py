"""Align the tokens that two tokenizers make of the same text.

Where tokens of both end at the same byte, the text falls into groups that hold
the same bytes on both sides.  Both tokenizers start anew at a blank behind another
character, so the stretches between such places are encoded and aligned by
themselves, each distinct one once.

A chunk of a text, cut wherever its size says, thus gives a fragment: an open head
up to the first such place, closed groups, and an open tail.  Joining neighbouring
fragments is associative, so the fragments of a very long document are made in
different tasks and joined in a tree.

Tokens of the two sides whose bytes overlap are linked.  How many documents hold a
link between two token ids tells how well the ids correspond.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass, field, replace
from functools import cached_property, lru_cache, reduce
from hashlib import sha256
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from maillens.llm.token_rollups import PIECES
from maillens.llm.word_arrays import slices as cut_rows
from maillens.session import scratch_path
from maillens.sources.tables import read_table

BYTE_VOCABULARY = "byte_bpe_50k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"
CHUNK_CHARS = 1 << 16
FAN_IN = 16
SLICE_BYTES = 1 << 20
# Slices are long rows, of which Spark reads a whole row group at once.
ROWS_READ_AT_ONCE = 2
LINKS_AT_ONCE = 1 << 19
# Neither tokenizer has a token with a blank behind another character, so both start anew here.
FRESH_START = re.compile(r"(?<=\S)(?= )")
STRETCH = re.compile(r"\s*\S+(?:(?! )\s+\S+)*(?:(?! )\s+)?|\s+")
STRETCHES_AT_ONCE = 64
STRETCHES_KEPT = 1 << 16
# The pattern matcher of the fast encoder gives up on blanks without end.
LONG_BLANKS = re.compile(r"\s{2000}")


class Tokenizers:
    """A byte-level tokenizer A and a piece tokenizer B, with the bytes of their tokens."""

    def __init__(self, byte_model: bytes, piece_model: bytes):
        model = json.loads(byte_model)["model"]
        # Printable bytes stand for themselves in the file, the others for characters from 256 on.
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in plain]
        byte_of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}
        ids = {bytes(byte_of[c] for c in token): i for token, i in model["vocab"].items()}
        merged = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        order = [bytes([b]) for b in range(256)] + [bytes(byte_of[c] for c in left + right) for left, right in merged]
        self.a_id = np.array([ids[token] for token in order], np.int64)
        self.fast = tiktoken.Encoding("a", pat_str=PIECES, special_tokens={},
                                      mergeable_ranks={token: rank for rank, token in enumerate(order)})
        self.byte_model = byte_model
        self.b = SentencePieceProcessor(model_proto=piece_model)
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode()
                        for i, p in enumerate(pieces)]
        self.a_size = np.zeros(max(ids.values()) + 1, np.int64)
        for token, i in ids.items():
            self.a_size[i] = len(token)
        self.b_size = np.array([len(token) for token in self.b_bytes])

    @cached_property
    def patient(self) -> Tokenizer:
        """Side A for texts that the fast encoder can't read; few need it."""
        tokenizer = Tokenizer.from_str(self.byte_model.decode("utf-8"))
        tokenizer.encode_special_tokens = True
        return tokenizer

    def encode(self, stretches: list[str]) -> tuple[np.ndarray, np.ndarray] | None:
        """Token ids of both sides; None unless both keep the bytes."""
        # The piece tokenizer is fastest on short texts.  Blanks at the end of a stretch end a text.
        texts, start = [], 0
        for end, stretch in enumerate(stretches, 1):
            if end - start == STRETCHES_AT_ONCE or end == len(stretches) or stretch[-1].isspace():
                texts.append("".join(stretches[start:end]))
                start = end
        a = [self.patient.encode(text, add_special_tokens=False).ids if LONG_BLANKS.search(text)
             else self.a_id[self.fast.encode_ordinary(text)] for text in texts]
        # It puts a blank in front itself.
        b = list(chain.from_iterable(self.b.encode([text[1:] for text in texts], num_threads=1)))
        data = "".join(texts).encode("utf-8")
        # Side A has a token for each byte, so it loses none.
        return (np.concatenate(a), np.array(b)) if b"".join(map(self.b_bytes.__getitem__, b)) == data else None


@lru_cache(maxsize=1)
def load_tokenizers(byte_model: bytes, piece_model: bytes) -> Tokenizers:
    return Tokenizers(byte_model, piece_model)


@lru_cache(maxsize=1)
def _numbers(top: int) -> np.ndarray:
    """Each number below ``top`` as text, then a comma; zeros fill the end."""
    width = len(str(top)) + 1
    return np.array([f"{i}," for i in range(top)], f"S{width}").view(np.uint8).reshape(top, width)


def closed_groups(a: np.ndarray, b: np.ndarray, a_end: np.ndarray, b_end: np.ndarray) -> tuple[bytes, np.ndarray, np.ndarray]:
    """Groups of tokens that start and end together; the ends count from their start.

    Gives the groups as text, ``a1,a2|b1;a3|b2,b3;``, the links, coded as A's id x
    65,536 + B's id, and for each group where its bytes, text and links end.
    """
    mark = np.zeros(a_end[-1] + 1, np.uint8)
    mark[a_end] = 1
    mark[b_end] |= 2
    ends = np.flatnonzero(mark)
    kind = mark[ends].astype(np.int64)
    # Between two successive ends lies the overlap of just one pair of tokens.
    a_at = np.cumsum(kind & 1) - (kind & 1)
    b_at = np.cumsum(kind >> 1) - (kind >> 1)
    common = np.flatnonzero(kind == 3)
    a_last, b_last = a_at[common], b_at[common]
    # Tokens of a group stand together, those of A first.
    a_place = np.arange(len(a)) + np.append(0, b_last + 1)[np.searchsorted(a_last, np.arange(len(a)))]
    b_place = np.arange(len(b)) + a_last[np.searchsorted(b_last, np.arange(len(b)))] + 1
    ids = np.empty(len(a) + len(b), np.int64)
    ids[a_place], ids[b_place] = a, b
    text = _numbers(1 << 16)[ids]
    size = np.count_nonzero(text, axis=1)
    text[a_place[a_last], size[a_place[a_last]] - 1] = ord("|")
    text[b_place[b_last], size[b_place[b_last]] - 1] = ord(";")
    flat = text.ravel()
    limits = np.stack([ends[common], np.cumsum(size)[b_place[b_last]], common + 1])
    return flat[flat > 0].tobytes(), a[a_at] << 16 | b[b_at], limits


@dataclass
class Fragment:
    """Alignment of a chunk of text.

    If both tokenizers start anew somewhere in it (``closed``), the head is the
    text before the first such place and the tail that behind the last one.  Else
    all text is in the head.
    """

    closed: bool
    head: str
    n_a: int = 0
    n_b: int = 0
    groups: bytes = b""
    links: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    tail: str = ""


class Numbers(dict):
    """Numbers its keys in the order in which they are first asked for."""

    def __missing__(self, key: str) -> int:
        self[key] = number = len(self)
        return number


class Aligner:
    """Aligns texts by their stretches, and keeps the alignment of those it has met."""

    def __init__(self, tokenizers: Tokenizers):
        self.tokenizers = tokenizers
        self.forget()

    def forget(self) -> None:
        self.number = Numbers()
        self.groups: list[bytes] = []
        self.links = np.zeros(0, np.int64)
        # Of each stretch: where its links end, how many they are (-1: bytes are lost), and its tokens of A and B.
        self.figures = np.zeros((4, 0), np.int64)

    def learn(self, stretches: list[str]) -> None:
        """Encode and align new stretches as one text."""
        ids = self.tokenizers.encode(stretches)
        if ids is None and len(stretches) > 1:
            half = len(stretches) // 2
            self.learn(stretches[:half])
            self.learn(stretches[half:])
            return
        if ids is None:
            self.groups.append(b"")
            self.figures = np.append(self.figures, [[0], [-1], [0], [0]], axis=1)
            return
        a, b = ids
        a_end, b_end = np.cumsum(self.tokenizers.a_size[a]), np.cumsum(self.tokenizers.b_size[b])
        text, links, (at, text_end, link_end) = closed_groups(a, b, a_end, b_end)
        ends = np.cumsum([len(s.encode("utf-8")) for s in stretches])
        last = np.searchsorted(at, ends)
        cuts = [0, *text_end[last].tolist()]
        self.groups += [text[i:j] for i, j in zip(cuts[:-1], cuts[1:], strict=True)]
        sizes = [np.diff(x, prepend=0) for x in (link_end[last], np.searchsorted(a_end, ends, side="right"),
                                                 np.searchsorted(b_end, ends, side="right"))]
        self.figures = np.append(self.figures, [len(self.links) + link_end[last], *sizes], axis=1)
        self.links = np.append(self.links, links)

    def align(self, texts: list[list[str]]) -> list[Fragment | None]:
        """The fragment of each text, given as stretches; None if a tokenizer changes its bytes."""
        if len(self.number) > STRETCHES_KEPT:
            self.forget()
        numbers = [[self.number[s] for s in text] for text in texts]
        new = list(islice(self.number, len(self.groups), None))
        if new:
            self.learn(new)
        return [self._join(text) for text in numbers]

    def _join(self, numbers: list[int]) -> Fragment | None:
        end, count, n_a, n_b = self.figures.take(np.array(numbers, np.int64), axis=1)
        if count.min(initial=0) < 0:
            return None
        ends = np.cumsum(count)
        links = self.links[np.repeat(end - ends, count) + np.arange(count.sum())]
        return Fragment(True, "", int(n_a.sum()), int(n_b.sum()), b"".join([self.groups[i] for i in numbers]), links)

    def chunk(self, text: str) -> Fragment | None:
        """The fragment of a chunk of text that may start and end anywhere."""
        start = FRESH_START.search(text, 1)
        if start is None:
            return Fragment(False, text)
        *inner, tail = STRETCH.findall(text, start.start())
        found = self.align([inner])[0]
        return found and replace(found, head=text[:start.start()], tail=tail)

    def compose(self, left: Fragment | None, right: Fragment | None) -> Fragment | None:
        """The fragment of two neighbouring chunks; associative.  None stays None."""
        if left is None or right is None:
            return None
        if not left.closed:
            return replace(right, head=left.head + right.head)
        if not right.closed:
            return replace(left, tail=left.tail + right.head)
        middle = self.align([STRETCH.findall(left.tail + right.head)])[0]
        return middle and Fragment(True, left.head, left.n_a + middle.n_a + right.n_a, left.n_b + middle.n_b + right.n_b,
                                   left.groups + middle.groups + right.groups,
                                   np.concatenate([left.links, middle.links, right.links]), right.tail)

    def finish(self, part: Fragment | None) -> Fragment | None:
        """The closed fragment of a whole text, which starts with a blank."""
        edge = Fragment(True, "")
        return self.compose(self.compose(edge, part), edge)


CHUNKS = pa.schema([("row", pa.int64()), ("id", pa.int64()), ("part", pa.int64()), ("text", pa.string())])
CHUNK_DDL = "row long, id long, part long, text string"
FRAGMENTS = pa.schema([("row", pa.int64()), ("id", pa.int64()), ("part", pa.int64()), ("closed", pa.bool_()), ("head", pa.string()),
                       ("n_a", pa.int64()), ("n_b", pa.int64()), ("groups", pa.binary()), ("links", pa.binary()), ("tail", pa.string())])
FRAGMENT_DDL = ("row long, id long, part long, closed boolean, head string, n_a long, n_b long, groups binary, links binary, "
                "tail string")


def _to_row(found: Fragment | None, **key: int) -> dict:
    return key if found is None else key | vars(found) | {"links": found.links.tobytes()}


def _from_row(row: dict) -> Fragment | None:
    """A row without a head stands for text of which a tokenizer changes the bytes."""
    if row["head"] is None:
        return None
    values = {name: row[name] for name in ("closed", "head", "n_a", "n_b", "groups", "tail")}
    return Fragment(**values, links=np.frombuffer(row["links"], np.int64))


def long_text_fragments(texts: DataFrame, models: Broadcast) -> DataFrame:
    """One fragment for each text, cut into chunks that are aligned in tasks of their own."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 32
        for batch in batches:
            for key, text in zip(batch.column("id").to_pylist(), batch.column("text"), strict=True):
                whole = " " + text.as_py()
                for part, start in enumerate(range(0, len(whole), CHUNK_CHARS)):
                    chunk = {"row": row, "id": key, "part": part, "text": whole[start:start + CHUNK_CHARS]}
                    yield pa.RecordBatch.from_pylist([chunk], schema=CHUNKS)
                row += 1

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(load_tokenizers(*models.value))
        for batch in batches:
            for row in batch.to_pylist():
                yield pa.RecordBatch.from_pylist([_to_row(aligner.chunk(row.pop("text")), **row)], schema=FRAGMENTS)

    def join(table: pa.Table) -> pa.Table:
        rows = table.sort_by("part").to_pylist()
        joined = reduce(Aligner(load_tokenizers(*models.value)).compose, map(_from_row, rows))
        key = {"row": rows[0]["row"], "id": rows[0]["id"], "part": rows[0]["part"] // FAN_IN}
        return pa.Table.from_pylist([_to_row(joined, **key)], schema=FRAGMENTS)

    path = scratch_path(texts.sparkSession, "long-texts")
    texts.mapInArrow(cut, CHUNK_DDL).write.parquet(path)
    chunks = texts.sparkSession.read.parquet(path)
    fragments = chunks.repartition("row", "part").mapInArrow(align, FRAGMENT_DDL)
    last = chunks.agg(F.max("part")).first()[0] or 0
    while last > 0:
        fragments = fragments.groupBy("row", F.floor(F.col("part") / FAN_IN)).applyInArrow(join, FRAGMENT_DDL)
        last //= FAN_IN
    return fragments


COUNTS = "id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"
SLICE_DDL = f"slice long, docs array<struct<{COUNTS}>>, codes binary, pairs array<long>, held array<long>"
SLICES = pa.schema([("slice", pa.int64()), ("docs", pa.list_(pa.struct([(name, pa.int64()) for name in ("id", "n_a", "n_b", "n_groups", "n_links")]
                                                                       + [("groups_sha256", pa.string())]))),
                    ("codes", pa.binary()), ("pairs", pa.list_(pa.int64())), ("held", pa.list_(pa.int64()))])


def _slice(key: int, docs: list[dict], links: list[np.ndarray]) -> pa.RecordBatch:
    """One row for many documents: their links as codes, and how many documents hold each pair of ids."""
    doc = np.repeat(np.arange(len(links)), [len(x) for x in links])
    pairs, codes = np.unique(np.concatenate(links), return_inverse=True)
    held = np.bincount(np.unique(doc * len(pairs) + codes) % max(1, len(pairs)), minlength=len(pairs))
    # Bytes of the same weight lie together, which packs them well.
    packed = codes.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()
    return pa.record_batch([pa.array([value], kind) for value, kind in zip((key, docs, packed, pairs, held), SLICES.types, strict=True)],
                           schema=SLICES)


def _slices(rows: Iterator[tuple[int, Fragment | None]]) -> Iterator[pa.RecordBatch]:
    """Put whole texts together in slices."""
    key = TaskContext.get().partitionId() << 32
    docs, links, held = [], [], 0
    for doc_id, part in rows:
        part = part or Fragment(True, "")
        docs.append({"id": doc_id, "n_a": part.n_a, "n_b": part.n_b, "n_groups": part.groups.count(b";"), "n_links": len(part.links),
                     "groups_sha256": sha256(part.groups[:-1]).hexdigest() if part.groups else ""})
        links.append(part.links)
        held += len(part.links) + 64
        if held >= LINKS_AT_ONCE:
            yield _slice(key, docs, links)
            key, docs, links, held = key + 1, [], [], 0
    if docs:
        yield _slice(key, docs, links)


def _document_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each document's links whose count is the best of their A id, and the sum of all counts."""
    for batch in batches:
        for row in range(batch.num_rows):
            docs = pa.RecordBatch.from_struct_array(batch.column("docs")[row].values)
            codes = np.frombuffer(batch.column("codes")[row].as_buffer(), np.uint8).reshape(4, -1).T.copy().view("<u4").ravel()
            counts = pa.RecordBatch.from_struct_array(batch.column("counts")[row].values) if batch.column("counts")[row].is_valid else None
            held, best = np.zeros((2, int(codes.max(initial=0)) + 1), np.int64)
            if counts is not None:
                place = counts.column("place").to_numpy()
                held[place], best[place] = counts.column("n").to_numpy(), counts.column("best").to_numpy(zero_copy_only=False)
            ends = np.append(0, np.cumsum(docs.column("n_links").to_numpy()))
            sums = [np.diff(np.append(0, np.cumsum(values[codes]))[ends]) for values in (best, held)]
            yield pa.record_batch([*docs.columns, *map(pa.array, sums)], names=[*docs.schema.names, "n_best", "count_sum"])


def align_documents(docs: DataFrame, byte_file: str, piece_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_a, n_b, n_groups, n_links, groups_sha256, n_best, count_sum) of each row.

    Texts are encoded with a blank in front.  ``byte_file`` is a byte-level
    vocabulary (A), ``piece_file`` a model of pieces (B).  A pair of ids counts once
    for each row that links them.  ``n_best`` is the number of a row's links whose
    pair counts most among those of its A id, ties included; ``count_sum`` adds up
    the counts of all its links.

    Null and empty texts, and those of which a tokenizer does not keep the bytes,
    have no tokens: all numbers are 0 and the digest is empty.  Rows may repeat,
    and ids too, null included; each row is a document.  No other column is read.
    """
    spark = docs.sparkSession
    models = []
    for name in (byte_file, piece_file):
        with open(name, "rb") as file:
            models.append(file.read())
    shared = spark.sparkContext.broadcast(models)
    column = {c: F.col("`" + c.replace("`", "``") + "`") for c in (id_col, text_col)}
    texts = docs.select(column[id_col].cast("long").alias("id"), column[text_col].cast("string").alias("text"))
    is_long = F.coalesce(F.length("text") > 2 * CHUNK_CHARS, F.lit(False))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(load_tokenizers(*shared.value))

        def rows() -> Iterator[tuple[int, Fragment | None]]:
            for batch in batches:
                for piece in cut_rows(batch, "text", SLICE_BYTES):
                    stretches = [STRETCH.findall(" " + text) if text else [] for text in piece.column("text").to_pylist()]
                    yield from zip(piece.column("id").to_pylist(), aligner.align(stretches), strict=True)
        return _slices(rows())

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(load_tokenizers(*shared.value))
        return _slices((row["id"], aligner.finish(_from_row(row))) for batch in batches for row in batch.to_pylist())

    path = scratch_path(spark, "aligned")
    texts.where(~is_long).mapInArrow(align, SLICE_DDL).union(
        long_text_fragments(texts.where(is_long), shared).mapInArrow(finish, SLICE_DDL)).write.option("parquet.block.row.count.limit", ROWS_READ_AT_ONCE).parquet(path)
    slices = spark.read.parquet(path)
    # A slice names each of its pairs once, so a pair that all documents hold makes one row per slice.
    pairs = slices.select("slice", F.posexplode(F.arrays_zip("pairs", "held")).alias("place", "of")).select(
        "slice", "place", "of.pairs", "of.held")
    counts = pairs.groupBy("pairs").agg(F.sum("held").alias("n")).withColumn("a", F.shiftright("pairs", 16))
    best = counts.groupBy("a").agg(F.max("n").alias("most"))
    judged = counts.join(best, "a").select("pairs", "n", (F.col("n") == F.col("most")).alias("best"))
    found = pairs.join(judged, "pairs").groupBy("slice").agg(F.collect_list(F.struct("place", "n", "best")).alias("counts"))
    sums = slices.select("slice", "docs", "codes").join(found, "slice", "left").mapInArrow(
        _document_sums, f"{COUNTS}, n_best long, count_sum long")
    return sums.withColumnRenamed("id", id_col)


def aligned_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Alignment figures of every document for a byte-level and a piece tokenizer."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return align_documents(read_table(spark, data_dir, "documents"), os.path.join(folder, BYTE_VOCABULARY),
                           os.path.join(folder, PIECE_VOCABULARY))
