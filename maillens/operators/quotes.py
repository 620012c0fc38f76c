"""Tell what people wrote themselves from what their replies repeat."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from maillens.operators.messages import extract_bodies
from maillens.operators.threads import answered_files
from maillens.session import ensure_checkpoint_dir

QUOTED_RUN = 5


def own_words_of(reply: Sequence[str], answered: Sequence[str], run: int = QUOTED_RUN) -> list[str]:
    """Words outside all runs of ``run`` words that also stand in the answered message."""
    known = {tuple(answered[i:i + run]) for i in range(len(answered) - run + 1)}
    quoted_until, own = 0, []
    for i, word in enumerate(reply):
        if tuple(reply[i:i + run]) in known:
            quoted_until = i + run
        if i >= quoted_until:
            own.append(word)
    return own


def own_words(raw: DataFrame) -> DataFrame:
    """``(path, answers, own_words, quoted)`` of each reply among raw files ``(path, raw)``.

    Words are runs of ASCII letters and digits in lower case, so quote marks, line
    breaks and punctuation make no difference.  A word is quoted if it lies in a run
    of five or more successive words that the answered message has too.  ``answers``
    is the file of that message.
    """
    ensure_checkpoint_dir(raw.sparkSession)
    found = F.regexp_extract_all("body", F.lit("[A-Za-z0-9]+"), 0)
    words = extract_bodies(raw).select("path", F.transform(found, F.lower).alias("words")).checkpoint()
    pairs = answered_files(raw).join(words, "path").join(
        words.select(F.col("path").alias("answers"), F.col("words").alias("answered")), "answers").select(
        "path", "answers", "words", "answered")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            replies, answered = (batch.column(name).to_pylist() for name in ("words", "answered"))
            own = [own_words_of(*pair) for pair in zip(replies, answered, strict=True)]
            quoted = [len(reply) - len(kept) for reply, kept in zip(replies, own, strict=True)]
            yield pa.record_batch([batch.column("path"), batch.column("answers"), pa.array(own, pa.list_(pa.string())),
                                   pa.array(quoted, pa.int64())], names=["path", "answers", "own_words", "quoted"])

    return pairs.mapInArrow(compare, "path string, answers string, own_words array<string>, quoted long")
