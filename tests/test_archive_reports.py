"""What reports over a raw archive return, against plain Python over the same files."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import mail_rules as R
import pytest
from pyspark.sql import functions as F

from maillens.operators import messages
from maillens.plans import pipeline, raw_jobs
from maillens.sources import csv_files, message_table, tables


@pytest.fixture(scope="module", params=["small_dir", "odd_dir"])
def archive(spark, request):
    """The folder of an archive and its raw files."""
    folder = request.getfixturevalue(request.param)
    return folder, tables.raw_mail(spark, folder).collect()


def is_mail(raw: bytes | None) -> bool:
    """Whether the first line is a header, once all bytes of 128 and above are gone."""
    name, colon, _ = R.ascii_text(raw).split("\n")[0].partition(":")
    return bool(colon and name) and all(33 <= ord(c) <= 126 for c in name)


def test_files_and_gaps_per_mailbox(spark, archive):
    folder, files = archive
    bodies = {r["path"]: r["body"] for r in raw_jobs.extract_body(spark, folder).collect()}
    want = defaultdict(Counter)
    for f in files:
        found, counts = R.headers(f["raw"]), want[f["mailbox"]]
        counts["files"] += 1
        if not is_mail(f["raw"]):
            counts["quarantined"] += 1
            continue
        counts["no_date"] += "date" not in found
        counts["no_sender"] += not R.addresses(found.get("from"))
        counts["no_recipients"] += not R.addresses(found.get("to"))
        counts["no_body"] += bodies[f["path"]] == ""
    names = ("files", "quarantined", "no_date", "no_sender", "no_recipients", "no_body")
    got = {r["mailbox"]: tuple(r[n] for n in names) for r in raw_jobs.mailbox_parse_summary(spark, folder).collect()}
    assert got == {box: tuple(counts[n] for n in names) for box, counts in want.items()}


def test_groups_of_equal_files(spark, archive):
    raw = tables.raw_mail(spark, archive[0])
    raw = raw.union(raw.where("length(raw) % 7 = 0").withColumn("path", F.concat(F.lit("copies/"), "path")))
    groups = defaultdict(list)
    for f in raw.collect():
        if f["raw"]:
            groups[bytes(f["raw"])].append(f["path"])
    want = {(min(paths), tuple(sorted(paths)), len(paths), len(raw)) for raw, paths in groups.items() if len(paths) > 1}
    got = [(r["first_path"], tuple(r["paths"]), r["copies"], r["size_bytes"]) for r in messages.duplicate_raw_files(raw).collect()]
    assert set(got) == want and len(got) == len(want) and want


def test_message_table_keeps_the_latest_file_of_each_id(spark, archive, tmp_path):
    folder, files = archive
    want, unnamed = {}, set()
    for f in files:
        key = R.headers(f["raw"]).get("message-id")
        if key is None:
            unnamed.add(f["path"])
        elif key not in want or (f["received_at"], f["path"]) > want[key]:
            want[key] = (f["received_at"], f["path"])
    raw, store = tables.raw_mail(spark, folder), str(tmp_path)
    for part in (1, 0, 1):
        message_table.merge_batch(spark, store, raw.where(f"pmod(hash(path), 2) = {part}"))
    rows = message_table.read_table(spark, store).collect()
    assert {r["message_id"]: (r["received_at"], r["path"]) for r in rows} == want and len(rows) == len(want)
    assert {r["path"] for r in message_table.read_quarantine(spark, store).collect()} == unnamed


def test_ranks_and_topics_of_a_raw_archive(spark, small_dir, tmp_path):
    links = defaultdict(set)
    for f in tables.raw_mail(spark, small_dir).collect():
        senders, to = (R.addresses(R.headers(f["raw"]).get(name)) for name in ("from", "to"))
        if senders and to:
            links[senders[0].lower()] |= {address.lower() for address in to}
    ranks = dict.fromkeys(links, 1.0)
    for _ in range(20):
        passed = defaultdict(float)
        for sender, recipients in links.items():
            for recipient in recipients if sender in ranks else ():
                passed[recipient] += ranks[sender] / len(recipients)
        ranks = {address: 0.15 + 0.85 * total for address, total in passed.items()}
    want = sorted(ranks.items(), key=lambda r: (-round(r[1], 9), r[0]))[:100]

    def check(rows):
        assert [r["email"] for r in rows] == [address for address, _ in want]
        assert [r["pagerank"] for r in rows] == pytest.approx([rank for _, rank in want])

    check(pipeline.pagerank_from_raw_archive(spark, small_dir).orderBy("position").collect())
    check(pipeline.archive_to_ranks_and_topics(spark, small_dir, k=3, out_dir=str(tmp_path)).orderBy("position").collect())
    check(csv_files.read_ranks(spark, os.path.join(tmp_path, "pagerank.csv")).orderBy("line").collect())
    stored = spark.read.parquet(os.path.join(tmp_path, "topics")).orderBy("topic").collect()
    direct = pipeline.topics_from_raw_archive(spark, small_dir, k=3).orderBy("topic").collect()
    parsed = pipeline.parsed_archive(tables.raw_mail(spark, small_dir))
    terms = pipeline.archive_corpus(spark, parsed, small_dir).terms
    for report in (stored, direct):
        assert [r["topic"] for r in report] == [0, 1, 2]
        for r in report:
            assert [terms[i] for i in r["term_indices"]] == r["topic_desc"] and len(set(r["topic_desc"])) == 10
            assert r["term_weights"] == sorted(r["term_weights"], reverse=True)
