"""Threads, reply times and communities: worked cases and plain-Python versions."""

from __future__ import annotations

import re
import statistics
from collections import Counter, defaultdict

from maillens.operators import communities, threads
from maillens.plans import graph_jobs, raw_jobs
from maillens.sources import tables


def mail(spark, *files):
    rows = [(f"{i}.eml", text.encode()) for i, text in enumerate(files)]
    return spark.createDataFrame(rows, "path string, raw binary")


def test_threads_worked_case(spark):
    # Made-up messages: a chain through a missing message, a copy, a file without its own id.
    raw = mail(spark,
               "Message-ID: <c@x> (sent)\nReferences: <gone@x>\n\nhi <zz@x>\n",
               "MESSAGE-ID: <d@x>\r\nReferences: <gone@x>\r\n\t<b@x>\r\n\r\nhi\r\n",
               "Message-ID: <d@x>\nReferences: <gone@x>\n <b@x>\nX-Copy: 1\n\nhi\n",
               "In-Reply-To: <b@x>\n\nno id of its own\n",
               "Message-ID: <alone@x>\n\nhi\n", "", "[settings]\nname=1\n")
    assert sorted(map(tuple, threads.thread_sizes(raw).collect())) == [("<alone@x>", 1, 1), ("<b@x>", 3, 4)]


def test_threads_match_union_find(spark, small_dir):
    parent: dict = {}

    def root(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    files = []
    for row in tables.thread_mail(spark, small_dir).collect():
        text = bytes(b for b in row["raw"] if b < 128).decode().replace("\r\n", "\n")
        head = re.sub(r"\n(?=[ \t])", "", "\n" + text.split("\n\n")[0])
        first = [re.search(rf"(?i)\n{name}:([^\n]*)", head) for name in ("message-id", "in-reply-to", "references")]
        own, *others = [re.findall(r"<[^<>\s]+>", m[1]) if m else [] for m in first]
        ids = own + [x for found in others for x in found]
        if ids:
            files.append((own[0] if own else None, ids))
            for x in ids:
                a, b = sorted((root(x), root(ids[0])))
                parent[b] = a
    expected = defaultdict(list)
    for own, ids in files:
        expected[root(ids[0])].append(own)
    want = {(k, len(set(v) - {None}) + v.count(None), len(v)) for k, v in expected.items()}
    assert set(map(tuple, raw_jobs.thread_sizes(spark, small_dir).collect())) == want


def test_reply_delays_worked_case(spark):
    def reply(own, to, date, sender="B <Bo@x.org>"):
        return f"Message-ID: {own}\nIn-Reply-To: {to}\nDate: {date}\nFrom: {sender}\n\nhi\n"

    # Made-up messages.
    raw = mail(spark,
               "Message-ID: <a@x>\nDate: Mon, 4 Jan 2016 09:30:00 -0500\nFrom: a@x.org\n\nhi\n",
               reply("<b@x>", "<a@x>", "2016-01-04 14:31:00"),
               reply("<b@x>", "<a@x>", "2016-01-05 14:31:00"),  # a copy of the message above
               reply("<c@x>", "see <a@x>", "Monday, January 4, 2016 02:29 PM"),
               reply("<d@x>", "<d@x>", "2016-01-04 14:31:00"),
               reply("<e@x>", "<a@x>", "2016-02-30 14:31:00"),
               reply("<f@x>", "<a@x>", "2016-01-04 14:31:00", "nobody"))
    assert sorted(r["delay"] for r in threads.reply_delays(raw).collect()) == [-60, 60]
    assert list(map(tuple, threads.median_delays(threads.reply_delays(raw)).collect())) == [("bo@x.org", 2, 0.0)]


def test_median_delays_are_exact(spark):
    delays = {"a": [5], "b": [-100_000, 100_000], "c": [7, 7, 90_000], "d": [i * i * 977 % 500_000 - 9 for i in range(400)]}
    rows = [(sender, delay) for sender, found in delays.items() for delay in found]
    got = threads.median_delays(spark.createDataFrame(rows, "sender string, delay long")).collect()
    assert {tuple(r) for r in got} == {(s, len(found), statistics.median(found)) for s, found in delays.items()}


def propagate(edges, rounds=10):
    weights = defaultdict(Counter)
    for src, dst in edges:
        if src != dst:
            weights[src][dst] += 1
            weights[dst][src] += 1
    labels = {x: x for edge in edges for x in edge}
    for _ in range(rounds):
        votes = {x: Counter() for x in labels}
        for x, near in weights.items():
            votes[x][labels[x]] += max(near.values())
            for y, weight in near.items():
                votes[x][labels[y]] += weight
        labels = {x: min(v, key=lambda label: (-v[label], label)) if v else labels[x] for x, v in votes.items()}
    return labels


def test_communities(spark, small_dir):
    worked = [("a", "b")] * 3 + [("c", "b"), ("z", "z")] + [("c", "d"), ("d", "c"), ("c", "d")] + [("d", "e")] * 3
    got = communities.correspondent_communities(spark.createDataFrame(worked, "src string, dst string"))
    assert dict(map(tuple, got.collect())) == {"a": "a", "b": "a", "c": "c", "d": "c", "e": "c", "z": "z"}
    edges = [tuple(r) for r in graph_jobs.export_edges(spark, small_dir, with_ids=False).collect()]
    assert dict(map(tuple, graph_jobs.correspondent_communities(spark, small_dir).collect())) == propagate(edges)
