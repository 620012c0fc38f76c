"""Parsing raw message files into the message table, and checks on raw files.

A raw table has at least ``raw`` (the file's bytes).  Parsing is one row in,
one row out, with no shuffle: header lookups, address extraction and text
cleaning are native expressions; only the MIME body and encoded subjects
pass through one Arrow-batched Python step.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from maillens.functions import headers as H
from maillens.functions import mime
from maillens.functions.text import (ascii_bytes_text, clean_message_body, compose_message,
                                     extract_addresses, strip_non_ascii)


def with_headers(raw: DataFrame, keep: Sequence[str],
                 names: Sequence[str] = ("Date", "From", "To", "Subject")) -> DataFrame:
    """``keep`` columns, the ASCII text as ``_text`` and one column per header
    (lower-case name with '-' as '_'), null where missing."""
    staged = raw.select(*keep, ascii_bytes_text("raw").alias("_text"))
    staged = staged.select(*keep, "_text", H.header_block("_text").alias("_block"))
    return staged.select(*keep, "_text", *[
        H.header_value(F.col("_block"), n).alias(n.lower().replace("-", "_")) for n in names])


def extract_headers(raw: DataFrame, keep: Sequence[str] = ("path",)) -> DataFrame:
    """``date, from_hdr, to_hdr`` header values of each raw file."""
    h = with_headers(raw, keep, ("Date", "From", "To"))
    return h.select(*keep, "date", F.col("from").alias("from_hdr"), F.col("to").alias("to_hdr"))


def decode_subjects(raw: DataFrame, keep: Sequence[str] = ("path",)) -> DataFrame:
    """The decoded ASCII subject of each raw file ('' when missing)."""
    h = with_headers(raw, keep, ("Subject",))
    return h.select(*keep, mime.decode_subject(F.col("subject")).alias("subject"))


def extract_bodies(raw: DataFrame, keep: Sequence[str] = ("path",)) -> DataFrame:
    """The decoded plain-text body of each raw file ('' when there is none)."""
    staged = raw.select(*keep, ascii_bytes_text("raw").alias("_text"))
    return staged.select(*keep, mime.mime_body(F.col("_text"))["body"].alias("body"))


def parse_messages(raw: DataFrame, keep: Sequence[str] = ("path",),
                   extra: Sequence[str] = ()) -> DataFrame:
    """The parsed message of each raw file.

    ``date`` (null when missing), ``from_addrs`` and ``to_addrs`` (address
    matches, [] when missing) and ``message``: the decoded subject, one space
    and the body after HTML stripping, line joining, punctuation blanking and
    non-ASCII deletion.  ``extra`` may name ``body``, ``has_html`` and
    ``errors`` to keep the MIME fields as well.
    """
    h = with_headers(raw, keep, ("Date", "From", "To", "Subject"))
    parsed = h.select(*keep, "date",
                      extract_addresses("from").alias("from_addrs"),
                      extract_addresses("to").alias("to_addrs"),
                      mime.decode_subject(F.col("subject")).alias("_subject"),
                      mime.mime_body(F.col("_text")).alias("_mime"))
    message = compose_message(strip_non_ascii("_subject"),
                              clean_message_body(F.col("_mime.body")))
    out = [F.col(f"_mime.{x}").alias(x) for x in extra]
    return parsed.select(*keep, "date", "from_addrs", "to_addrs", message.alias("message"), *out)


def quarantine_reason() -> Column:
    """'empty' for a file without bytes, 'no_headers' when its first line (after
    deleting bytes of 128 and above) is not a header line, else null."""
    return (F.when(F.col("raw").isNull() | (F.length("raw") == 0), F.lit("empty"))
            .when(~H.starts_with_header(ascii_bytes_text("raw")), F.lit("no_headers")))


def quarantined_files(raw: DataFrame) -> DataFrame:
    """``path, reason`` of the files that are not mail."""
    return raw.select("path", quarantine_reason().alias("reason")).where(
        F.col("reason").isNotNull())


def split_quarantine(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(passing rows unchanged, quarantined path and reason)``."""
    tagged = raw.withColumn("_reason", quarantine_reason())
    passing = tagged.where(F.col("_reason").isNull()).drop("_reason")
    held = tagged.where(F.col("_reason").isNotNull()).select(
        "path", F.col("_reason").alias("reason"))
    return passing, held


def mailbox_parse_summary(raw: DataFrame) -> DataFrame:
    """Per mailbox: files, quarantined, and parse gaps among the other files."""
    tagged = raw.withColumn("_q", quarantine_reason().isNotNull())
    parsed = parse_messages(tagged, keep=("mailbox", "_q"), extra=("body",))
    ok = ~F.col("_q")
    return parsed.groupBy("mailbox").agg(
        F.count(F.lit(1)).alias("files"),
        F.count(F.when(F.col("_q"), 1)).alias("quarantined"),
        F.count(F.when(ok & F.col("date").isNull(), 1)).alias("no_date"),
        F.count(F.when(ok & (F.size("from_addrs") == 0), 1)).alias("no_sender"),
        F.count(F.when(ok & (F.size("to_addrs") == 0), 1)).alias("no_recipients"),
        F.count(F.when(ok & (F.col("body") == ""), 1)).alias("no_body"))


def html_only_messages(raw: DataFrame) -> DataFrame:
    """Files with an HTML part but no plain-text body, with their subject."""
    h = with_headers(raw, ("path",), ("Subject",))
    staged = h.select("path", mime.decode_subject(F.col("subject")).alias("subject"),
                      mime.mime_body(F.col("_text")).alias("_mime"))
    return staged.where(F.col("_mime.has_html") & (F.col("_mime.body") == "")).select(
        "path", "subject")


def parse_errors(parsed: DataFrame) -> DataFrame:
    """``(path, error, body_chars)``: each kind of damage of a parsed message.

    ``parsed`` has ``body`` and ``errors``.  ``body_chars`` is the length of the
    text that survived.
    """
    return parsed.select("path", F.explode("errors").alias("error"), F.length("body").cast("long").alias("body_chars"))


def attachment_inventory(raw: DataFrame) -> DataFrame:
    """One row per file attached to a message, with name, type, size and digest."""
    return raw.select("path", "raw").mapInPandas(
        mime.attachment_rows, "path string, part_no int, filename string, content_type string, size_bytes long, sha256 string")


def duplicate_raw_files(raw: DataFrame) -> DataFrame:
    """Groups of two or more non-empty files with byte-equal contents.

    Files are grouped by SHA-256 digest and length, so only a 32-byte key,
    not the file bytes, is shuffled.
    """
    keyed = raw.where(F.length("raw") > 0).select(
        "path", F.sha2("raw", 256).alias("_digest"), F.length("raw").cast("long").alias("_len"))
    grouped = keyed.groupBy("_digest", "_len").agg(
        F.min("path").alias("first_path"),
        F.array_sort(F.collect_list("path")).alias("paths"),
        F.count(F.lit(1)).alias("copies"))
    return grouped.where(F.col("copies") >= 2).select(
        "first_path", "paths", "copies", F.col("_len").alias("size_bytes"))
