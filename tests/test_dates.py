"""Date-header reading and monthly volume, checked against plain Python.

The plain-Python rules below use ``datetime.strptime`` directly, independent of
the Spark patterns, and count months with a dictionary.
"""

from __future__ import annotations

import datetime as dt
import os
import re
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from maillens.functions.dates import sent_instant, utc_month
from maillens.plans import graph_jobs

ZONED = ["%d %b %Y %H:%M:%S %z", "%d %b %Y %H:%M %z"]
ZONELESS = ["%Y-%m-%d %H:%M:%S", "%Y-%m-%dT%H:%M:%S", "%B %d, %Y %I:%M %p",
            "%B %d, %Y %I:%M:%S %p"]


def python_instant(text):
    if text is None:
        return None
    s = re.sub(r"\s*\([^)]*\)\s*$", "", text.strip())
    s = re.sub(r"^[A-Za-z]+,\s*", "", s)
    s = re.sub(r"\s+", " ", s)
    for fmt in ZONED:
        try:
            return dt.datetime.strptime(s, fmt).astimezone(dt.timezone.utc)
        except ValueError:
            pass
    for fmt in ZONELESS:
        try:
            return dt.datetime.strptime(s, fmt).replace(tzinfo=dt.timezone.utc)
        except ValueError:
            pass
    return None


def python_month(text):
    instant = python_instant(text)
    return None if instant is None else instant.strftime("%Y-%m")


def python_volume(path):
    rows = pq.read_table(path, columns=["sent_date", "from_list"]).to_pylist()
    messages = defaultdict(int)
    senders = defaultdict(set)
    for r in rows:
        month = python_month(r["sent_date"])
        messages[month] += 1
        sender = (r["from_list"] or "").split(",", 1)[0].lower()
        if r["from_list"] is not None and sender.strip():
            senders[month].add(sender)
    return {m: (n, len(senders[m])) for m, n in messages.items()}


CASES = [
    ("Sat, 11 Jan 2014 20:21:39 -0800", "2014-01"),
    ("Fri, 31 Jan 2014 23:30:00 -0100", "2014-02"),
    ("Sat, 18 Jan 2014 23:46:07 -0800 (UTC)", "2014-01"),
    ("23 Jan 2014 22:09:53 -0800", "2014-01"),
    ("Wed, 1 Jan 2014 00:10:00 +0100", "2013-12"),
    ("2014-02-09 08:43:19", "2014-02"),
    ("Friday, March 28, 2014 02:21 AM", "2014-03"),
    ("Friday, August 1, 2014 09:10 PM", "2014-08"),
    ("None", None),
    ("", None),
    ("not a date", None),
    (None, None),
]


def test_worked_cases(spark):
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(CASES)], "i int, d string")
    got = dict(df.select("i", utc_month(sent_instant("d"), "UTC").alias("m")).collect())
    assert [got[i] for i in range(len(CASES))] == [m for _, m in CASES]
    assert [python_month(t) for t, _ in CASES] == [m for _, m in CASES]


def test_month_is_utc_in_any_session_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = spark.createDataFrame([(t,) for t, _ in CASES], "d string")
        tz = spark.conf.get("spark.sql.session.timeZone")
        got = [r[0] for r in df.select(utc_month(sent_instant("d"), tz)).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == [m for _, m in CASES]


@pytest.mark.parametrize("which", ["sf0.001", "sf0.01", "odd"])
def test_monthly_volume_matches_python(spark, data_root, odd_dir, which):
    data_dir = odd_dir if which == "odd" else os.path.join(data_root, which)
    got = {r["month"]: (r["messages"], r["senders"])
           for r in graph_jobs.monthly_message_volume(spark, data_dir).collect()}
    assert got == python_volume(os.path.join(data_dir, "mail_export.parquet"))


def test_monthly_volume_keeps_every_row(spark, small_dir):
    out = graph_jobs.monthly_message_volume(spark, small_dir)
    total = out.agg(F.sum("messages")).first()[0]
    assert total == spark.read.parquet(os.path.join(small_dir, "mail_export.parquet")).count()
    assert out.where(F.col("month").isNull()).count() == 1


def python_spans(path):
    spans = {}
    for r in pq.read_table(path, columns=["sent_date", "from_list"]).to_pylist():
        sender = (r["from_list"] or "").split(",", 1)[0].lower()
        if r["from_list"] is None or not sender.strip():
            continue
        instant = python_instant(r["sent_date"])
        n, dated, first, last = spans.get(sender, (0, 0, None, None))
        if instant is not None:
            t = int(instant.timestamp())
            dated += 1
            first = t if first is None else min(first, t)
            last = t if last is None else max(last, t)
        spans[sender] = (n + 1, dated, first, last)
    return spans


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_sender_activity_span_matches_python(spark, data_root, odd_dir, which):
    data_dir = odd_dir if which == "odd" else os.path.join(data_root, which)
    out = graph_jobs.sender_activity_span(spark, data_dir).select(
        "sender", "messages", "dated_messages",
        F.unix_seconds("first_sent").alias("first"), F.unix_seconds("last_sent").alias("last"))
    got = {r["sender"]: (r["messages"], r["dated_messages"], r["first"], r["last"])
           for r in out.collect()}
    assert got == python_spans(os.path.join(data_dir, "mail_export.parquet"))
