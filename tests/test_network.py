"""Core groups and the reach of news against plain-Python versions on made-up mail."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest

from maillens.operators.cores import core_groups
from maillens.operators.news import news_reach


def plain_core_groups(edges: list[tuple]) -> dict:
    near = defaultdict(set)
    for a, b in edges:
        near[a], near[b]
        if a != b:
            near[a].add(b)
            near[b].add(a)

    def k_core(k: int) -> set:
        left = set(near)
        while bad := {v for v in left if len(near[v] & left) < k}:
            left -= bad
        return left

    out, k = {v: (0, v) for v in near}, 1
    while inside := k_core(k):
        for v in inside:
            group, todo = {v}, [v]
            while todo:
                more = near[todo.pop()] & inside - group
                group |= more
                todo += more
            out[v] = (k, min(group))
        k += 1
    return out


@pytest.mark.parametrize("seed", range(4))
def test_core_groups(spark, seed):
    rng = random.Random(seed)
    edges = [(f"n{rng.randrange(12 * g, 12 * g + 12):02d}", f"n{rng.randrange(12 * g, 12 * g + 12):02d}") for g in range(3) for _ in range(10 + 22 * g)]
    edges += [("n01", "n13"), ("n14", "n30"), ("alone", "alone"), ("p", "q"), ("p", "q")]
    found = core_groups(spark.createDataFrame(edges, "src string, dst string")).collect()
    assert {r.email: (r.core, r.core_group) for r in found} == plain_core_groups(edges) and len(found) == len({r.email for r in found})


def test_core_groups_of_nothing(spark):
    assert core_groups(spark.createDataFrame([], "src string, dst string")).count() == 0


def plain_reach(letters: list[tuple], origin: str, start: dt.datetime) -> dict:
    knew, sender = {origin: start - dt.timedelta.resolution}, {}
    for at in sorted({sent for *_, sent in letters if sent and sent >= start}):
        now = defaultdict(list)
        for a, b, sent in letters:
            if sent == at and a in knew and knew[a] < at and b not in knew:
                now[b].append(a)
        for b, who in now.items():
            knew[b], sender[b] = at, min(who)
    return {(origin, b): (knew[b], who) for b, who in sender.items()}


def test_news_reach(spark):
    rng, start = random.Random(2), dt.datetime(2015, 6, 1)
    letters = [(f"p{rng.randrange(25)}", f"p{rng.randrange(25)}", start + dt.timedelta(hours=rng.randrange(-20, 60))) for _ in range(150)]
    letters += [("p1", "late", None), ("p1", "p1", start), *[(f"c{i}", f"c{i + 1}", start + dt.timedelta(hours=i)) for i in range(12)]]
    rows = spark.createDataFrame(letters, "src string, dst string, sent timestamp")
    found = news_reach(rows, ["P1", "p2", "c0", "nobody"], "2015-06-01 00:00:00+00:00").collect()
    want = {k: v for origin in ("p1", "p2", "c0") for k, v in plain_reach(letters, origin, start).items()}
    assert {(r.origin, r.email): (r.reached_at, r.passed_by) for r in found} == want and len(found) == len(want)
