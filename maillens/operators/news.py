"""Whom a piece of news could have reached by mail, and how early."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from maillens.session import stored


def news_reach(letters: DataFrame, origins: Sequence[str], start: str) -> DataFrame:
    """``(origin, email, reached_at, passed_by)``: earliest arrival over chains of letters.

    ``letters`` has ``src``, ``dst`` and ``sent``, a timestamp; those without a
    date are left out.  Each origin knows the news at ``start`` (a timestamp text
    with its zone) and may pass it on from then; everybody else only in letters sent
    later than the one that told them.  ``passed_by`` sent the earliest letter to
    arrive, the smallest address if there are several.

    Each round follows the letters of those who were reached for the first time or
    earlier than known, so settled parts of the network are not read again.
    """
    spark = letters.sparkSession
    first = F.unix_micros(F.lit(start).cast("timestamp"))
    letters = stored(letters.select("src", "dst", F.unix_micros("sent").alias("sent")).where(F.col("sent") >= first).distinct(), "letters")
    names = sorted({origin.lower() for origin in origins})
    known = stored(spark.createDataFrame([(name, name) for name in names], "origin string, email string").withColumn("at", first - 1), "news")
    news = known
    while not news.isEmpty():
        told = news.join(letters, (F.col("email") == F.col("src")) & (F.col("sent") > F.col("at"))).groupBy(
            "origin", F.col("dst").alias("email")).agg(F.min("sent").alias("at"))
        before = known.withColumnRenamed("at", "before")
        news = stored(told.join(before, ["origin", "email"], "left").where("before is null or at < before").drop("before"), "news")
        known = stored(known.unionByName(news).groupBy("origin", "email").agg(F.min("at").alias("at")), "news")
    senders = known.select("origin", F.col("email").alias("src"), F.col("at").alias("knew"))
    arrivals = known.where("email != origin").select("origin", F.col("email").alias("dst"), F.col("at").alias("sent"))
    last = letters.join(arrivals, ["dst", "sent"]).join(senders, ["origin", "src"]).where("sent > knew")
    return last.groupBy("origin", F.col("dst").alias("email"), F.timestamp_micros("sent").alias("reached_at")).agg(
        F.min("src").alias("passed_by"))
