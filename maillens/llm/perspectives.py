"""Render dialogues from each participant's point of view.

A dialogue of several people teaches a model to speak as any of them.  For each
participant the same turns are written out with that person as the assistant
and all others as named users; only the assistant's turns count in training.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from maillens.sources.tables import read_table

SYSTEM = "system"
NOBODY = ""
# A rendered text holds so many turns at most; longer dialogues continue in further parts.
PART_TURNS = 64
OPEN, CLOSE = "<|turn|>", "<|end|>"


def _harmless(text: Column) -> Column:
    """The text without anything that could pass for a mark."""
    return F.replace(text, F.lit("<|"), F.lit("<\\|"))


def _rendered(turn: Column) -> Column:
    """Header, text and end mark of a turn as seen by column ``assistant``."""
    speaker = (F.when(turn["speaker"] == SYSTEM, F.lit(SYSTEM))
               .when(turn["speaker"] == F.col("assistant"), F.lit("assistant"))
               .when(turn["speaker"] == NOBODY, F.lit("user name=unknown"))
               .otherwise(F.concat(F.lit("user name="), F.translate(_harmless(turn["speaker"]), "\r\n", "  "))))
    return F.struct(F.concat(F.lit(OPEN), speaker, F.lit("\n")).alias("head"),
                    F.concat(_harmless(turn["text"]), F.lit(CLOSE)).alias("body"),
                    (turn["speaker"] == F.col("assistant")).alias("own"))


def participant_views(turns: DataFrame, conversation_col: str = "conv_id", turn_col: str = "turn",
                      speaker_col: str = "role", text_col: str = "text", part_turns: int = PART_TURNS) -> DataFrame:
    """(conversation, part, assistant, rendered, mask) for each participant of each dialogue.

    ``mask`` lists the [start, end) character ranges of ``rendered`` that count
    in training: the assistant's texts with their end marks.  A dialogue is cut
    into parts of ``part_turns`` turns at most, and every part is rendered for
    everyone who speaks anywhere in the dialogue.  Parts after the dialogue's
    first system turn open with that turn again.  The system speaks in its own
    name and is nobody's point of view; neither are turns without a speaker (null
    or empty), who appear as ``user name=unknown``.  A ``<|`` in texts and names is
    written ``<\\|``, so that no text can pass for a turn of its own.

    Turns go in the order of their numbers, null first; equal numbers by speaker
    and text.  Rows that repeat a turn exactly count once.  Null texts are
    empty.  Rows without a conversation form one of their own.
    """
    # A struct equals another also if the conversation in it is null.
    plain = turns.select(
        F.struct(F.col(conversation_col).alias("id")).alias("conversation"), F.col(turn_col).cast("long").alias("turn"),
        F.coalesce(F.col(speaker_col).cast("string"), F.lit(NOBODY)).alias("speaker"),
        F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    # Turn numbers spread long dialogues over tasks; places within them bound each part.
    span = plain.withColumn("span", F.coalesce(F.floor(F.col("turn") / part_turns), F.lit(-(1 << 62))))
    in_order = Window.partitionBy("conversation", "span").orderBy("turn", "speaker", "text")
    placed = span.distinct().withColumn("place", F.row_number().over(in_order) - 1)
    parts = placed.groupBy("conversation", "span", F.expr(f"place div {part_turns}").alias("section")).agg(
        F.array_sort(F.collect_list(F.struct("place", "turn", "speaker", "text"))).alias("turns"))

    # Who speaks in the whole dialogue, for each of its spans; the turns themselves stay where they are.
    turn = F.struct("turn", "speaker", "text")
    people = span.groupBy("conversation").agg(
        F.collect_set(F.when(~F.col("speaker").isin(SYSTEM, NOBODY), F.col("speaker"))).alias("speakers"),
        F.min(F.when(F.col("speaker") == SYSTEM, turn)).alias("opening"), F.collect_set("span").alias("spans")).select(
        F.col("conversation").alias("of"), "speakers", "opening", F.explode("spans").alias("in_span"))
    own = F.transform("turns", lambda t: F.struct(t["turn"].alias("turn"), t["speaker"].alias("speaker"), t["text"].alias("text")))
    opened = F.when(F.col("opening") < own[0], F.concat(F.array("opening"), own)).otherwise(own)
    seen = parts.join(people, (F.col("conversation") == F.col("of")) & (F.col("span") == F.col("in_span"))).select(
        F.col("conversation.id").alias("conversation"), F.struct("span", "section").alias("part"), opened.alias("turns"),
        F.explode("speakers").alias("assistant"))
    texts = seen.select("conversation", "part", "assistant", F.explode(F.array(F.transform("turns", _rendered))).alias("texts"))
    start = F.struct(F.lit(0).alias("at"), F.lit([]).cast("array<struct<start:int,end:int>>").alias("mask"))

    def add(state: Column, text: Column) -> Column:
        begin = state["at"] + F.length(text["head"])
        end = begin + F.length(text["body"])
        marked = F.when(text["own"], F.array_append(state["mask"], F.struct(begin.alias("start"), end.alias("end"))))
        return F.struct((end + 1).alias("at"), F.coalesce(marked, state["mask"]).alias("mask"))

    return texts.select(
        F.col("conversation").alias(conversation_col), "part", "assistant",
        F.array_join(F.transform("texts", lambda t: F.concat(t["head"], t["body"])), "\n").alias("rendered"),
        F.aggregate("texts", start, add)["mask"].alias("mask"))


def rendered_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every conversation as each of its participants would speak it."""
    return participant_views(read_table(spark, data_dir, "conversations"))
