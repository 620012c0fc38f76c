"""Conversation threads and reply times, from the id headers of raw files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from maillens.functions.dates import header_instant
from maillens.functions.text import extract_addresses
from maillens.operators.components import connected_components
from maillens.operators.messages import with_headers
from maillens.session import ensure_checkpoint_dir

MESSAGE_ID = r"<[^<>\s]+>"
DAY_SECONDS = 86_400


def message_ids(header: str) -> Column:
    """All ids of a header, in order; a missing header has none."""
    return F.coalesce(F.regexp_extract_all(header, F.lit(MESSAGE_ID), 0), F.array().cast("array<string>"))


def thread_sizes(raw: DataFrame) -> DataFrame:
    """``(thread_id, messages, files)`` of each conversation.

    Files that share an id in Message-ID, In-Reply-To or References are in one
    thread, also through further files.  ``thread_id`` is the smallest of all
    their ids.  A message stored several times counts once in ``messages``; a
    file without an id of its own counts as one message.  Files that hold no id
    at all are in no thread.
    """
    ensure_checkpoint_dir(raw.sparkSession)
    headers = with_headers(raw, (), ("Message-ID", "In-Reply-To", "References"))
    own = message_ids("message_id")
    files = headers.select(F.get(own, F.lit(0)).alias("own"), F.array_distinct(F.concat(
        own, message_ids("in_reply_to"), message_ids("references"))).alias("ids")).where("size(ids) > 0").select(
        "own", F.col("ids")[0].alias("first"), "ids").checkpoint()
    roots = connected_components(files.select("first", F.explode("ids").alias("other")))
    threads = files.select("own", "first").join(roots, F.col("first") == F.col("node"), "left").select(
        F.coalesce("root", "first").alias("thread_id"), "own")
    # Copies are counted per message first, so a long thread is combined before it meets in one task.
    copies = threads.groupBy("thread_id", "own").agg(F.count("*").alias("files"))
    return copies.groupBy("thread_id").agg(
        F.sum(F.when(F.col("own").isNull(), F.col("files")).otherwise(1)).alias("messages"), F.sum("files").alias("files"))


def reply_delays(raw: DataFrame) -> DataFrame:
    """``(sender, delay)``: seconds from a message to each reply, by who replied.

    A reply names the answered message first in In-Reply-To.  Of copies of a
    message the one with the smallest path counts.  Replies without a sender's
    address, and pairs without two readable dates, are left out.
    """
    headers = with_headers(raw, ("path",), ("Message-ID", "In-Reply-To", "Date", "From"))
    copies = headers.select(
        F.get(message_ids("message_id"), F.lit(0)).alias("own"),
        F.struct("path", F.get(message_ids("in_reply_to"), F.lit(0)).alias("answered"),
                 F.unix_seconds(header_instant("date")).alias("sent"),
                 F.lower(F.get(extract_addresses("from"), F.lit(0))).alias("sender")).alias("file"))
    ensure_checkpoint_dir(raw.sparkSession)
    messages = copies.where("own is not null").groupBy("own").agg(F.min("file").alias("file")).select(
        "own", "file.*").checkpoint()
    asked = messages.select(F.col("own").alias("question"), F.col("sent").alias("asked")).where("asked is not null")
    replies = messages.where("answered != own and sent is not null and sender is not null")
    return replies.join(asked, F.col("answered") == F.col("question")).select(
        "sender", (F.col("sent") - F.col("asked")).alias("delay"))


def answered_files(raw: DataFrame) -> DataFrame:
    """``(path, answers)``: the file of each reply and that of the message it answers.

    Messages, their copies and replies are told as in ``reply_delays``; dates and
    senders do not matter.
    """
    headers = with_headers(raw, ("path",), ("Message-ID", "In-Reply-To"))
    files = headers.select(F.get(message_ids("message_id"), F.lit(0)).alias("own"),
                           F.struct("path", F.get(message_ids("in_reply_to"), F.lit(0)).alias("answered")).alias("file"))
    ensure_checkpoint_dir(raw.sparkSession)
    messages = files.where("own is not null").groupBy("own").agg(F.min("file").alias("file")).select("own", "file.*").checkpoint()
    asked = messages.select(F.col("own").alias("question"), F.col("path").alias("answers"))
    return messages.where("answered != own").join(asked, F.col("answered") == F.col("question")).select("path", "answers")


def median_delays(delays: DataFrame) -> DataFrame:
    """``(sender, replies, median_seconds)`` with exact medians.

    Delays are counted per second and per day.  The days tell where a sender's
    middle replies lie, and only those days are looked at by the second.  So no
    step holds more than a day's seconds, or a sender's days, in one group.
    """
    ensure_checkpoint_dir(delays.sparkSession)
    counts = delays.groupBy("sender", "delay").agg(F.count("*").alias("n")).withColumn(
        "day", F.floor(F.col("delay") / DAY_SECONDS)).checkpoint()
    by_day = Window.partitionBy("sender")
    days = (counts.groupBy("sender", "day").agg(F.sum("n").alias("in_day"))
            .withColumn("before", F.sum("in_day").over(by_day.orderBy("day")) - F.col("in_day"))
            .withColumn("replies", F.sum("in_day").over(by_day)))
    # Places of the middle replies, from 1; both are the same if the number is odd.
    low, high = F.floor((F.col("replies") + 1) / 2), F.floor(F.col("replies") / 2) + 1
    middle = days.where((F.col("before") < high) & (F.col("before") + F.col("in_day") >= low)).drop("in_day")
    upto = F.col("before") + F.sum("n").over(Window.partitionBy("sender", "day").orderBy("delay"))
    placed = counts.join(middle, ["sender", "day"]).withColumn("upto", upto)

    def at(place: Column) -> Column:
        return F.max(F.when((F.col("upto") >= place) & (F.col("upto") - F.col("n") < place), F.col("delay")))

    return placed.groupBy("sender", "replies").agg(((at(low) + at(high)) / 2).alias("median_seconds"))
