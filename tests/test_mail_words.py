"""Bursts of terms, own words of replies and pseudonyms; all texts are made up."""

from __future__ import annotations

import datetime as dt
import itertools
import re

import numpy as np

from maillens.functions.pseudonyms import replace_addresses
from maillens.operators.bursts import burst_days, day_costs, term_bursts
from maillens.operators.quotes import own_words, own_words_of


def test_cheapest_states_are_found():
    rng = np.random.default_rng(3)
    for _ in range(40):
        messages = rng.integers(1, 30, 8)
        held = rng.binomial(messages, rng.choice([0.05, 0.4], 8))
        if not 0 < 2 * held.sum() < messages.sum():
            continue
        calm, burst = day_costs(held, messages)

        def cost(states) -> float:
            starts = sum(now and not before for before, now in zip((False, *states), states))
            return sum(b if s else a for a, b, s in zip(calm, burst, states)) + starts * np.log(8)

        best = min(map(cost, itertools.product([False, True], repeat=8)))
        assert abs(cost(tuple(burst_days(held, messages).tolist())) - best) < 1e-9


def test_bursts_of_terms(spark):
    rows = [(d * 20 + i, ["all", "tax", "tax"] if i < (15 if d in (4, 5) else 1) else ["all"], dt.date(2020, 1, 1 + 2 * d)) for d in range(12) for i in range(20)]
    lemmas = spark.createDataFrame([r[:2] for r in rows] + [(9999, ["tax"])], "msg_id long, words array<string>")
    days = spark.createDataFrame([(r[0], r[2]) for r in rows], "msg_id long, day date")
    found = term_bursts(lemmas, days, ["tax", "all", "none"]).collect()
    assert [tuple(r)[:4] for r in found] == [("tax", dt.date(2020, 1, 9), dt.date(2020, 1, 11), 30)] and found[0].weight > 0


def test_words_of_a_reply():
    asked = "one two three four five six seven".split()
    assert own_words_of("yes one two three four five no six seven".split(), asked) == ["yes", "no", "six", "seven"]
    assert own_words_of(asked[1:] + asked[:4], asked) == asked[:4]
    assert own_words_of(asked, asked[:4]) == asked and own_words_of([], asked) == []


def test_own_words_of_replies(spark):
    def mail(own: str, answered: str, body: str) -> bytearray:
        return bytearray(f"From: a@x.example\nMessage-ID: <{own}@x>\n{answered}\n\n{body}\n".encode())

    question = "Shall we meet on Monday at ten in the hall?"
    rows = [("b/1", mail("q", "Subject: x", question)), ("a/1", mail("q", "Subject: x", question)),
            ("r/1", mail("r", "In-Reply-To: <q@x>", f"Yes, Monday.\n\nOn Friday A wrote:\n> {question.upper()[:23]}\n> {question[24:]}")),
            ("r/2", mail("s", "In-Reply-To: <gone@x>", "lost")), ("r/3", mail("t", "In-Reply-To: <r@x>", ""))]
    found = {r.path: r for r in own_words(spark.createDataFrame(rows, "path string, raw binary")).collect()}
    assert set(found) == {"r/1", "r/3"} and found["r/1"].answers == "a/1"
    assert found["r/1"].own_words == "yes monday on friday a wrote".split() and found["r/1"].quoted == 10
    assert found["r/3"].own_words == [] and found["r/3"].quoted == 0


def test_pseudonyms(spark):
    pattern = re.compile(r"[\w.-]+@[\w.-]+", re.ASCII)
    texts = ["Ann@x.example,bob@y.example", "write to ANN@X.example. or <bob@y.example>; not @home", "", None, "a@b@c@d", "no address", "é@x.example"]
    rows = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    got = {r.id: r.text for r in rows.select("id", replace_addresses("text", "key").alias("text")).collect()}
    other = {r.id: r.text for r in rows.select("id", replace_addresses("text", "other").alias("text")).collect()}
    names = {}
    for i, text in enumerate(texts):
        if text is None:
            assert got[i] is None
            continue
        assert pattern.split(got[i]) == pattern.split(text)
        for address, name in zip(pattern.findall(text), pattern.findall(got[i]), strict=True):
            assert names.setdefault(address.lower(), name) == name and name == name.lower()
    assert len(set(names.values())) == len(names) and got[0] != other[0]
    assert names["ann@x.example"] != names["ann@x.example."]
