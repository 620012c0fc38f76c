"""Text cleaning functions: worked cases and agreement with plain Python."""

from __future__ import annotations

import mail_rules as R
import pytest
from pyspark.sql import functions as F

from maillens.functions import headers as H
from maillens.functions import text as T


def one(spark, col_fn, value, dtype="string"):
    df = spark.createDataFrame([(value,)], f"v {dtype}")
    return df.select(col_fn(F.col("v")).alias("out")).first()["out"]


@pytest.mark.parametrize("value, expected", [
    ("café © ok", "caf  ok"),
    (None, ""),
    ("plain", "plain"),
])
def test_strip_non_ascii(spark, value, expected):
    assert one(spark, T.strip_non_ascii, value) == expected


@pytest.mark.parametrize("value, expected", [
    ("<p>a</p><p>b</p><script>x</script>", "ab"),
    ("1 < 2 &amp; 3", "1 < 2 & 3"),
    ("<STYLE>p{}</STYLE>x&nbsp;y &copy; &#x41;&#66;", "x\xa0y \xa9 AB"),
    ("<!-- c -->keep <b>bold</b> <bob@x.com>", "keep bold "),
    (None, None),
])
def test_strip_html(spark, value, expected):
    assert one(spark, T.strip_html, value) == expected


@pytest.mark.parametrize("value", [
    " a   b \n\n c\td ", "x\r\ny z", "  ", "", "one  two   three", "\x1ctab\x1f", None])
def test_join_lines(spark, value):
    assert one(spark, T.join_lines, value) == R.join_lines(value)


def test_join_lines_worked_case(spark):
    assert one(spark, T.join_lines, " a   b \n\n c\td ") == "a b c\td"


@pytest.mark.parametrize("value, expected", [
    ("Hi, Bob! See a@b.com (now)", "Hi Bob See a@b.com now "),
    ("a-----b", "a  b"),
    (" x ", " x "),
    (None, None),
])
def test_clean_body(spark, value, expected):
    assert one(spark, T.clean_body, value) == expected


def test_clean_body_runs(spark):
    for n in range(1, 14):
        s = "a" + " " * n + "b"
        assert one(spark, T.clean_body, s) == R.clean_body(s)


@pytest.mark.parametrize("value, expected", [
    ('"Doe, J" <J.Doe@Ex.com>, b-c@y.org', ["J.Doe@Ex.com", "b-c@y.org"]),
    ('"a@x.com" <a@x.com>', ["a@x.com", "a@x.com"]),
    ("a+tag@x.com", ["tag@x.com"]),
    ("undisclosed-recipients:;", []),
    ("trail.@x.com.", ["trail.@x.com."]),
    (None, []),
])
def test_extract_addresses(spark, value, expected):
    assert one(spark, T.extract_addresses, value) == expected


def test_tokenize_worked_case(spark):
    got = one(spark, T.tokenize, "Re: Don't email bob@x.com 2016 fonts")
    assert got == ["dont", "email", "bobxcom", "fonts"]


@pytest.mark.parametrize("value", [
    "café  don't\nnew line  x", "A1b2C3 ab abc", "", "   ", "tab\tsep word"])
def test_tokenize_matches_rule(spark, value):
    assert one(spark, T.tokenize, value) == R.tokenize(value)


def test_tokens_of_many_messages_stay_with_their_message(spark):
    """Null, empty and damaged texts, made up for the test, stand between others."""
    texts = [None, "one two three", "", "a b", "  Four--ty  \nfive ", "ÄÖ日本語 çava", None, "x" * 5000]
    df = spark.createDataFrame(list(enumerate(texts)), "id int, text string").coalesce(1).union(
        spark.sql("select 8, cast(X'616263FF64C3' as string)"))
    got = {r["id"]: r["words"] for r in df.select("id", T.tokenize("text").alias("words")).collect()}
    assert got == {i: R.tokenize(text or "") for i, text in enumerate(texts)} | {8: ["abcd"]}


def test_tokens_are_split_in_batches(spark):
    """A function call for each token made this the slowest step of all topic queries."""
    plan = spark.range(1).select(T.tokenize(F.lit("some words")))._jdf.queryExecution().executedPlan().toString()
    assert "ArrowEvalPython" in plan and "lambda" not in plan


def test_drop_stopwords_worked_case(spark):
    from maillens.operators.topics import STOP_WORDS
    df = spark.createDataFrame([(["dont", "tax", "font", "fonts", "tax"],)], "w array<string>")
    got = df.select(T.drop_stopwords("w", STOP_WORDS).alias("o")).first()["o"]
    assert got == ["tax", "fonts", "tax"]


def test_words_are_dropped_and_replaced_in_batches(spark):
    """Lists without any word, missing words and missing lists stay as they are."""
    rows = [(0, ["the", "taxes", None, "tax"]), (1, None), (2, []), (3, ["the"]), (4, ["taxes"])]
    words = spark.createDataFrame(rows, "i int, w array<string>").coalesce(1)
    got = words.select("i", T.drop_stopwords("w", ["the"]).alias("kept"), T.replace_words("w", {"taxes": "tax"}).alias("new"))
    assert {r.i: (r.kept, r.new) for r in got.collect()} == {
        0: (["taxes", "tax"], ["the", "tax", None, "tax"]), 1: (None, None), 2: ([], []), 3: ([], ["the"]), 4: (["taxes"], ["tax"])}
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "ArrowEvalPython" in plan and "lambda" not in plan


def test_stop_list_sizes():
    from maillens.operators.topics import ENGLISH_STOP_WORDS, MARKUP_STOP_WORDS, STOP_WORDS
    assert len(ENGLISH_STOP_WORDS) == 122
    assert len(MARKUP_STOP_WORDS) == 39
    assert len(set(STOP_WORDS)) == 161
    assert not {"alt", "com", "edu"} & set(STOP_WORDS)


def test_compose_message_keeps_space(spark):
    df = spark.createDataFrame([("", ""), ("Subj", None)], "s string, b string")
    got = [r["m"] for r in df.select(T.compose_message("s", "b").alias("m")).collect()]
    assert got == [" ", "Subj "]


def test_text_functions_match_rules_on_documents(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text")
    out = docs.select("doc_id", "text", T.join_lines("text").alias("j"),
                      T.clean_body("text").alias("c")).collect()
    for r in out:
        assert r["j"] == R.join_lines(r["text"])
        assert r["c"] == R.clean_body(r["text"])


def test_strip_html_matches_rule_on_pages(spark, small_dir):
    pages = spark.read.parquet(f"{small_dir}/pages.parquet").select("page_id", "html")
    for r in pages.select("html", T.strip_html("html").alias("t")).collect():
        assert r["t"] == R.strip_html(r["html"])


def test_long_white_space_and_folded_headers(spark):
    # Both texts are made up for the test.
    folded = "From: a@x.com\nTo: " + ",\n\t".join(f"p{i}@x.com" for i in range(50_000)) + "\n\nbody"
    rows = spark.createDataFrame([("a" + "\t" * 1_000_000 + "b", bytearray(folded, "ascii"))], "text string, raw binary")
    line, to = rows.select(T.join_lines("text"), H.extract_headers("raw")[2]).first()
    assert len(line) == 1_000_002
    assert to.startswith("p0@x.com,\tp1@x.com") and to.count("@") == 50_000
