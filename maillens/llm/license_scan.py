"""Find licence notices in documents by diagonal voting.

All word triples of the documents are joined with those of the known notices.
Matches of one notice that lie on one diagonal (place in the document minus
place in the notice) vote for its start there.  An inserted or missing word
moves the rest to a neighbouring diagonal, so neighbours are merged.  Where enough
of a notice was found, the document's words there are compared with it one by
one, and the words that tell licences apart must be those of the label.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from maillens.session import ensure_checkpoint_dir
from maillens.sources.tables import read_table

# (label, words): a phrase counts wherever its words stand consecutively.
PHRASES = [
    ("mit", "under the mit license"),
    ("apache-2", "apache license version 2"),
    ("cc-by-nc", "cc by nc"),
]
_CC = "This work is licensed under a Creative Commons Attribution{} 4.0 International License"
_GNU = ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU {}General "
        "Public License as published by the Free Software Foundation")
# (label, words, pattern): opening statements of common licences.  Most of the words must be there, whatever the
# version, and the pattern, in lower-cased words with single blanks, tells the licence from others of like wording.
NOTICES = [
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files", ""),
    ("apache-2", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except "
                 "in compliance with the License", r"\bapache license (version )?2\b"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
            "that the following conditions are met", ""),
    ("gpl", _GNU.format(""), r"\bgnu general\b"),
    ("lgpl", _GNU.format("Lesser "), r"\bgnu (lesser|library) general\b"),
    ("agpl", _GNU.format("Affero "), r"\bgnu affero general\b"),
    ("cc-by", _CC.format(""), r"\battribution\b(?! (non ?commercial|share ?alike|no ?deriv))"),
    ("cc-by-sa", _CC.format("-ShareAlike"), r"\battribution share ?alike\b"),
    ("cc-by-nd", _CC.format("-NoDerivatives"), r"\battribution no ?deriv"),
    ("cc-by-nc", _CC.format("-NonCommercial"), r"\battribution non ?commercial\b(?! (share ?alike|no ?deriv))"),
    ("cc-by-nc-sa", _CC.format("-NonCommercial-ShareAlike"), r"\battribution non ?commercial share ?alike\b"),
    ("cc-by-nc-nd", _CC.format("-NonCommercial-NoDerivatives"), r"\battribution non ?commercial no ?deriv"),
]
NEAR_DIAGONALS = 3
MIN_SHARE = 0.8
FEW_SPANS = 250_000
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _words(text: Column) -> Column:
    """Lower-cased words: runs of letters, digits and non-ASCII characters."""
    lowered = F.translate(F.coalesce(text, F.lit("")), CAPITALS, CAPITALS.lower())
    return F.array_remove(F.split(lowered, SEPARATORS), "")


def _triples(texts: DataFrame, place: str) -> DataFrame:
    """Every three consecutive words of column ``words``, with the place of the first."""
    words, rest = F.col("words"), F.size("words")
    after = F.arrays_zip(words.alias("w1"), F.slice(words, 2, rest).alias("w2"),
                         F.slice(words, 3, rest).alias("w3"))
    others = [c for c in texts.columns if c != "words"]
    return (texts.select(*others, F.posexplode(after).alias(place, "triple"))
            .select(*others, place, "triple.*")
            .where("w3 is not null").withColumn("hash", F.xxhash64("w1", "w2", "w3")))


def license_notices(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    phrases: list[tuple[str, str]] = PHRASES, notices: list[tuple[str, str, str]] = NOTICES,
                    min_share: float = MIN_SHARE) -> DataFrame:
    """(id, version, label, is_phrase, start, share): where licence texts stand in each document.

    ``start`` is the place of the first matching word, counted from 0, and
    ``share`` how much of the notice was found.  Phrases of three words or more
    are found wherever all their words stand consecutively; notices where
    ``min_share`` of their words other than numbers stand in nearly the same
    places and their pattern matches there.
    ``version`` is a hash of the text, so rows that repeat an id are told apart.
    Null and empty texts have no words and no notices.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    known = [F.struct(F.lit(k).alias("notice"), F.lit(label).alias("label"), F.lit(text).alias("text"), F.lit(pattern).alias("pattern"),
                      F.lit(k < len(phrases)).alias("is_phrase"))
             for k, (label, text, pattern) in enumerate([*((*phrase, "") for phrase in phrases), *notices])]
    templates = spark.range(1).select(F.inline(F.array(*known))).select(
        "notice", "label", "is_phrase", "pattern", _words(F.col("text")).alias("words")).withColumn("triples", F.size("words") - 2)
    # The lists above are in the driver's memory, so their triples are few.
    wanted = F.broadcast(_triples(templates.drop("pattern"), "at"))
    texts = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("version"), _words(F.col(text_col)).alias("words"))
    found = _triples(texts, "place").join(wanted, ["hash", "w1", "w2", "w3"])
    votes = found.groupBy("id", "version", "notice", "label", "is_phrase", "triples",
                          (F.col("place") - F.col("at")).alias("diagonal")).agg(
        F.count_distinct("at").alias("votes"), F.min("place").alias("start")).checkpoint()
    whole = votes.where("is_phrase and votes = triples").select(
        "id", "version", "label", "is_phrase", "start", F.lit(1.0).alias("share"))

    in_order = Window.partitionBy("id", "version", "notice").orderBy("diagonal")
    apart = F.coalesce((F.col("diagonal") - F.lag("diagonal").over(in_order) > NEAR_DIAGONALS).cast("int"), F.lit(0))
    merged = (votes.where("not is_phrase").withColumn("apart", apart)
              .withColumn("span", F.sum("apart").over(in_order))
              .groupBy("id", "version", "notice", "triples", "span")
              .agg(F.sum("votes").alias("votes"), F.min("start").alias("start"), F.min("diagonal").alias("begin"),
                   F.max("diagonal").alias("last")))
    # A changed word spoils up to three triples.
    spans = merged.where(F.col("votes") >= (1 - 3 * (1 - min_share)) * F.col("triples")).select(
        F.struct("id", "version").alias("of"), "notice", "start", "begin", "last").checkpoint()
    # Few documents have notices as a rule; then their texts need no shuffle.
    near = F.broadcast(spans) if spans.count() <= FEW_SPANS else spans
    there = texts.select(F.struct("id", "version").alias("text"), "words").join(near, F.col("text") == F.col("of")).join(
        F.broadcast(templates.select("notice", "label", "is_phrase", "pattern", F.col("words").alias("wanted"))), "notice")

    def between(first: Column, end: Column) -> Column:
        """The document's words from place ``first`` to before ``end``."""
        return F.slice("words", F.greatest(first, F.lit(0)) + 1, F.greatest(end, F.lit(0)) - F.greatest(first, F.lit(0)))

    places = F.transform("wanted", lambda word, k: F.struct(word.alias("word"), k.alias("k")))
    counted = F.filter(places, lambda w: ~w["word"].rlike("^[0-9]+$"))
    same = F.filter(counted, lambda w: F.array_contains(
        between(F.col("begin") + w["k"] - NEAR_DIAGONALS, F.col("last") + w["k"] + NEAR_DIAGONALS + 1), w["word"]))
    notice = F.array_join(between(F.col("begin"), F.col("last") + F.size("wanted") + NEAR_DIAGONALS), " ")
    verified = there.where(F.rlike(notice, F.col("pattern"))).select(
        "of.id", "of.version", "label", "is_phrase", "start", (F.size(same) / F.size(counted)).alias("share"))
    return whole.union(verified.where(F.col("share") >= min_share).distinct())


def licensed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence labels of every document, with the number and places of the known phrases."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    phrase = F.col("is_phrase")

    def joined(labels: Column) -> Column:
        return F.array_join(F.array_sort(F.collect_set(labels)), ",")

    found = license_notices(docs).groupBy("id", "version").agg(
        F.count_if(phrase).alias("n_base"), F.min(F.when(phrase, F.col("start"))).alias("first_word"),
        F.max(F.when(phrase, F.col("start"))).alias("last_word"), joined(F.when(phrase, F.col("label"))).alias("base_labels"),
        joined(F.col("label")).alias("labels"), F.max("share").alias("score"))
    counted = docs.select("doc_id", F.xxhash64("text").alias("of"),
                          F.size(_words(F.col("text"))).cast("long").alias("n_words"))
    return counted.join(found, counted["doc_id"].eqNullSafe(found["id"]) & (counted["of"] == found["version"]), "left").select(
        "doc_id", "n_words", F.coalesce("n_base", F.lit(0)).cast("long").alias("n_base"),
        F.col("first_word").cast("long"), F.col("last_word").cast("long"), F.coalesce("base_labels", F.lit("")).alias("base_labels"),
        F.coalesce("labels", F.lit("")).alias("labels"), F.coalesce("score", F.lit(0.0)).alias("score"))
