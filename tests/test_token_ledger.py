"""Token totals from a change feed against a plain replay; all changes are made up."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

from maillens.sources import token_ledger as L

SCHEMA = "change_id long, changed_at timestamp, doc_id long, source string, text string"


def replay(changes: list[tuple]) -> dict:
    docs, days, totals = {}, defaultdict(lambda: [0] * 5), defaultdict(int)
    out = {}
    for _, at, doc, source, text in sorted(changes, key=lambda c: (c[1], c[0])):
        old, new = docs.get(doc), None if text is None else (source, text)
        if old == new:
            continue
        size = [len([w for w in v[1].split(" ") if len(w) >= 3]) if v else 0 for v in (old, new)]
        if new:
            day = days[at.date(), source]
            day[1 if old else 0] += 1
            day[3] += size[1]
            totals[source] += size[1]
            docs[doc] = new
        if old:
            day = days[at.date(), old[0]]
            day[2] += new is None
            day[4] += size[0]
            totals[old[0]] -= size[0]
            if new is None:
                del docs[doc]
        for s in {v[0] for v in (old, new) if v}:
            out[at.date(), s] = totals[s]
    return {key: (*days[key], total) for key, total in out.items()}


def test_updates_equal_a_replay_of_all_changes(spark, tmp_path):
    rng = random.Random(1)
    changes = [(i, dt.datetime(2020, 1, 1) + dt.timedelta(hours=rng.randrange(200)), rng.randrange(9), rng.choice(["s1", "s2", None]),
                rng.choice([None, "", "abc", "abc defg", "one two three four", "x yy zzz"])) for i in range(150)]
    ledger = str(tmp_path / "ledger")
    parts = [changes[60:], changes[:90], changes[20:40], []]
    for part in parts:  # late, repeated and empty deliveries
        L.take_changes(spark, ledger, spark.createDataFrame(part, SCHEMA))
    found = {(r.day, r.source): tuple(r)[2:] for r in L.daily_totals(spark, ledger).collect()}
    assert found == replay(changes)


def test_update_that_stopped_half_way_counts_nothing(spark, tmp_path, monkeypatch):
    ledger, rows = str(tmp_path / "ledger"), spark.createDataFrame([(1, dt.datetime(2020, 1, 1), 1, "s", "abc def")], SCHEMA)
    with monkeypatch.context() as broken:
        broken.setattr(L.fs, "write_text", lambda *_: 1 / 0)
        try:
            L.take_changes(spark, ledger, rows)
        except ZeroDivisionError:
            pass
    assert L.daily_totals(spark, ledger).count() == 0
    L.take_changes(spark, ledger, rows)
    assert L.daily_totals(spark, ledger).first().total_tokens == 2
