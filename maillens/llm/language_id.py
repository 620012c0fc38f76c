"""Language identification by cross-parsing.

For each language a sample of labelled text becomes a suffix automaton, which
knows every string that occurs in the sample.  A document is parsed against it
greedily: each phrase is the longest match that starts where the last one
ended.  Text needs few phrases in its own language and many in others.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from maillens.llm.word_arrays import after_row, carried, quoted, slices
from maillens.sources.tables import read_table

# The labelled sample of a language: so many rows, with so many characters of each,
# taken as stretches from all over the text.
SAMPLE_ROWS = 64
SAMPLE_CHARS = 320
STRETCH_CHARS = 80
FOLDS = 5
UNKNOWN = "und"

# Texts are parsed in pieces of this length, all pieces of a slice side by side.
PIECE_BYTES = 512
SLICE_BYTES = 1 << 20


@dataclass
class LanguageModel:
    """Parsing tables of all languages over shared byte classes.

    ``steps[l][state + class]`` is twice the next state, plus 1 if the phrase
    ended and a new one began.  Class 0 stands for all bytes outside letters.
    """

    languages: list[str]
    classes: np.ndarray
    steps: list[np.ndarray]
    phrase_bits: list[float]


def suffix_automaton(text: np.ndarray) -> list[dict[int, int]]:
    """Transitions per state; a string leads on from state 0 exactly if ``text`` has it."""
    moves, link, length = [{}], [-1], [0]
    last = 0
    for symbol in text.tolist():
        state, new = last, len(moves)
        moves.append({})
        link.append(0)
        length.append(length[last] + 1)
        while state >= 0 and symbol not in moves[state]:
            moves[state][symbol] = new
            state = link[state]
        if state >= 0:
            target = moves[state][symbol]
            if length[target] != length[state] + 1:
                clone = len(moves)
                moves.append(dict(moves[target]))
                link.append(link[target])
                length.append(length[state] + 1)
                while state >= 0 and moves[state].get(symbol) == target:
                    moves[state][symbol] = clone
                    state = link[state]
                link[target] = target = clone
            link[new] = target
        last = new
    return moves


def _letters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lower-cased bytes with all ASCII other than letters blanked, and where each text starts."""
    lowered = pc.utf8_lower(pc.fill_null(texts, "")).cast(pa.large_binary())
    _, offsets, data = lowered.buffers()
    bounds = np.frombuffer(offsets, np.int64)[lowered.offset:lowered.offset + len(lowered) + 1]
    data = np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]] if data else np.zeros(0, np.uint8)
    bounds = bounds - bounds[0]
    letter = (data >= 128) | ((data >= 97) & (data <= 122))
    keep = letter.copy()
    keep[1:] |= letter[:-1]  # one blank after each word, however many other bytes follow
    kept = np.concatenate([[0], np.cumsum(keep)])
    return np.where(letter, data, 32).astype(np.uint8)[keep], kept[bounds]


def train(samples: list[tuple[str, str]]) -> LanguageModel:
    """A model from (language, text) samples, small enough to hold in memory."""
    languages = sorted({language for language, _ in samples})
    texts = [_letters(pa.array([t for l, t in samples if l == language], pa.string()))[0] for language in languages]
    letters = sorted({b for text in texts for b in np.unique(text).tolist()} - {32})
    classes = np.full(256, len(letters) + 1)
    classes[32] = 0
    classes[letters] = np.arange(1, len(letters) + 1)
    width = len(letters) + 3  # the blank, the letters, unseen bytes and the filler
    steps = []
    for text in texts:
        moves = suffix_automaton(classes[text])
        restart = np.zeros(width, np.int64)
        for symbol, state in moves[0].items():
            restart[symbol] = state
        table = np.tile(restart * width * 2 + 1, (len(moves), 1))
        for state, row in enumerate(moves):
            for symbol, after in row.items():
                table[state, symbol] = after * width * 2
        table[:, -1] = 0
        steps.append(table.ravel().astype(np.int32))
    return LanguageModel(languages, classes, steps, [math.log2(len(text) + 1) for text in texts])


def phrase_counts(model: LanguageModel, texts: pa.Array) -> np.ndarray:
    """Bits each language (column) needs to name the phrases of each text (row)."""
    data, starts = _letters(texts)
    sizes = np.diff(starts)
    pieces = -(-sizes // PIECE_BYTES)
    of = np.repeat(np.arange(len(texts)), pieces)
    first = starts[of] + PIECE_BYTES * (np.arange(len(of)) - np.repeat(np.cumsum(pieces) - pieces, pieces))
    left = starts[of + 1] - first
    filler = int(model.classes.max()) + 1
    padded = np.append(model.classes[data].astype(np.uint8), np.full(PIECE_BYTES, filler, np.uint8))
    columns = np.lib.stride_tricks.sliding_window_view(padded, PIECE_BYTES)[first].T.copy()
    columns[np.arange(PIECE_BYTES)[:, None] >= left] = filler
    out = np.zeros((len(texts), len(model.languages)))
    for k, steps in enumerate(model.steps):
        state, phrases = np.zeros(len(of), np.int32), np.ones(len(of), np.int32)
        for column in columns:
            step = steps.take(state + column)
            phrases += step & 1
            state = step >> 1
        out[:, k] = np.bincount(of, phrases, len(texts)) * model.phrase_bits[k]
    return out


def has_letter(text: Column) -> Column:
    """True for texts with a letter of any script, false for all others and null."""
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def learn(labelled: DataFrame, sample_rows: int = SAMPLE_ROWS, sample_chars: int = SAMPLE_CHARS) -> LanguageModel | None:
    """Learn from columns id, text and lang; rows without text or lang teach nothing.

    At most ``sample_rows`` rows per language, chosen by a hash of their ids among
    those with a letter, and ``sample_chars`` characters of each are used.  These
    are stretches that start at hashed places anywhere in the text, so a header
    that many texts share teaches little.  The tables of one language then take
    about 10 MB.
    """
    by_hash = Window.partitionBy("lang").orderBy(F.xxhash64("id"), "id")
    labelled = labelled.where(F.col("lang").isNotNull() & has_letter(F.col("text")))
    chosen = (labelled.select("id", "lang")
              .withColumn("place", F.row_number().over(by_hash)).where(F.col("place") <= sample_rows))
    ids = [row.id for row in chosen.select("id").distinct().collect()]
    places = F.greatest(F.length("text") - STRETCH_CHARS, F.lit(0)) + 1
    stretches = [F.substring("text", F.pmod(F.xxhash64("id", F.lit(i)), places).cast("int") + 1, F.lit(STRETCH_CHARS))
                 for i in range(sample_chars // STRETCH_CHARS)]
    # A text that is not longer than the sample is taken whole.
    taken = F.when(F.length("text") <= sample_chars, F.col("text")).otherwise(F.concat_ws(" ", *stretches))
    rows = labelled.where(F.col("id").isin(ids)).select("lang", taken.alias("text")).where(has_letter(F.col("text")))
    samples = sorted((row.lang, row.text) for row in rows.collect())
    return train(samples) if samples else None


def predict(docs: DataFrame, model: LanguageModel | None, text_col: str = "text",
            keep: list[str] | None = None) -> DataFrame:
    """Rows with lang_pred and score, judged by their whole text alone.

    ``keep`` lists the columns to carry along; all by default.  Columns that
    are already called lang_pred or score are replaced.  ``score`` is how much
    fewer bits the best language needs than the second best, from 0 (a tie) to
    1; equal languages go in code point order.  Null texts and texts without a
    letter are ``und`` with score 0, as all texts are if no language was
    learned.  Repeated rows are predicted alike.
    """
    kept = [c for c in keep or docs.columns if c not in ("lang_pred", "score")]
    rows = docs.select(F.struct(*(quoted(c) for c in kept if c != text_col)).alias("row"), F.col(text_col).cast("string").alias("text"),
                       has_letter(F.col(text_col)).alias("known"))
    shared = docs.sparkSession.sparkContext.broadcast(list(vars(model).values()) if model else None)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = LanguageModel(*shared.value) if shared.value else None
        for batch in batches:
            for piece in slices(batch, "text", SLICE_BYTES):
                languages, scores = [UNKNOWN] * piece.num_rows, np.zeros(piece.num_rows)
                if model:
                    bits = phrase_counts(model, piece.column("text"))
                    low = np.partition(np.column_stack([bits, np.full(len(bits), np.inf)]), 1, axis=1)
                    known = piece.column("known").to_numpy(zero_copy_only=False)
                    scores = np.where(known, 1 - low[:, 0] / np.maximum(low[:, 1], 1e-9), 0.0)
                    languages = [model.languages[best] if k else UNKNOWN
                                 for best, k in zip(bits.argmin(axis=1), known, strict=True)]
                texts = piece.column("text") if text_col in kept else pa.nulls(piece.num_rows, pa.string())
                yield pa.record_batch([piece.column("row"), texts, pa.array(languages, pa.string()), pa.array(scores)],
                                      names=["row", "text", "lang_pred", "score"])

    schema = after_row(rows, "text string, lang_pred string, score double")
    return rows.mapInArrow(run, schema).select(*carried(kept, text_col), "lang_pred", "score")


def held_out(id_col: str = "doc_id") -> Column:
    """True for the fifth of ids that no model learns from."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % FOLDS == 0, F.lit(False))


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from the labels of four fifths of them."""
    docs = read_table(spark, data_dir, "documents")
    model = learn(docs.where(~held_out()).select(F.col("doc_id").alias("id"), "text", "lang"))
    return predict(docs, model, keep=["doc_id"]).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
