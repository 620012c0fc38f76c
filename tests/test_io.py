"""Round trips through real files: CSV exports, EML folders and mbox archives.

Every message here is made up for the tests; some carry deliberately odd
bytes (invalid UTF-8, CR, unescaped 'From ' lines).
"""

from __future__ import annotations

import gzip
import os
import random

from maillens.operators import messages as M
from maillens.operators import rows
from maillens.sources import csv_files as C


def test_messages_file_round_trip(spark, tmp_path):
    rows = [(0, "a|b", 'say "hi"', "line1\nline2", None),
            (1, "", " lead", "trail ", "cr\rx"),
            (2, "plain", "x,,y", "", "z|\"q\"")]
    df = spark.createDataFrame(rows, "msg_id long, Date string, `From` string, `To` string, Message string")
    path = str(tmp_path / "messages.csv")
    C.write_messages(df, path, order_by="msg_id")
    back = C.read_messages(spark, path).orderBy("msg_id").collect()
    assert [r["msg_id"] for r in back] == [0, 1, 2]
    assert back[0]["date"] == "a|b" and back[0]["to_addrs"] == ["line1\nline2"]
    assert back[0]["message"] is None
    assert back[1]["date"] is None and back[1]["from_addrs"] == [" lead"]
    assert back[1]["message"] == "cr\rx"
    assert back[2]["from_addrs"] == ["x", "", "y"] and back[2]["to_addrs"] == []
    assert back[2]["message"] == 'z|"q"'
    first = open(next(os.path.join(path, f) for f in sorted(os.listdir(path))
                      if f.endswith(".csv"))).readline()
    assert first == "Date|From|To|Message\n"


def test_content_edges_nodes_round_trip(spark, tmp_path):
    content = spark.createDataFrame([(3, "a|b \"c\"\nd"), (1, "x")], "msg_id long, message string")
    C.write_content(content, str(tmp_path / "content.csv"))
    back = sorted(tuple(r) for r in C.read_content(spark, str(tmp_path / "content.csv")).collect())
    assert back == [(1, "x"), (3, "a|b \"c\"\nd")]
    edges = spark.createDataFrame([(0, "a@x", "b@x"), (1, 'q"@x', "c,d@x")],
                                  "edge_index long, src string, dst string")
    C.write_edges(edges, str(tmp_path / "edges.csv"))
    assert sorted(tuple(r) for r in C.read_numbered_edges(spark, str(tmp_path / "edges.csv")).collect()) \
        == [(0, "a@x", "b@x"), (1, 'q"@x', "c,d@x")]
    assert sorted(tuple(r) for r in C.read_edges(spark, str(tmp_path / "edges.csv")).collect()) \
        == [("a@x", "b@x"), ('q"@x', "c,d@x")]
    header = [open(os.path.join(tmp_path, "edges.csv", f)).readline()
              for f in os.listdir(tmp_path / "edges.csv") if f.endswith(".csv")]
    assert set(header) == {",From,To\n"}


def test_single_ranks_file(spark, tmp_path):
    top = spark.createDataFrame([(2, "b", 0.5), (1, "a", 0.75)], "position int, email string, pagerank double")
    path = str(tmp_path / "pagerank.csv")
    C.write_ranks(top, path)
    assert open(path).read() == "email,pagerank\na,0.75\nb,0.5\n"
    assert [tuple(r) for r in C.read_ranks(spark, path).orderBy("line").collect()] == \
        [(1, "a", 0.75), (2, "b", 0.5)]


def test_second_ranks_file_keeps_the_first(spark, tmp_path):
    path = str(tmp_path / "pagerank.csv")
    for rank in (0.25, 0.75):
        C.write_ranks(spark.createDataFrame([(1, "a", rank)], "position int, email string, pagerank double"), path)
    assert open(path).read() == "email,pagerank\na,0.75\n"
    earlier = [f for f in os.listdir(tmp_path) if f.startswith("pagerank.csv.")]
    assert len(earlier) == 1 and "0.25" in open(tmp_path / earlier[0]).read()


def test_numbered_rows_are_written_as_they_stand(spark, tmp_path):
    rng = random.Random(4)
    edges = spark.createDataFrame([(f"{rng.random()}@x", "b@x") for _ in range(500)], "src string, dst string").repartition(4)
    numbered = rows.with_row_index(edges, ["src"], name="edge_index", num_partitions=4).select("edge_index", "src", "dst")
    C.write_edges(numbered, str(tmp_path / "edges.csv"), in_order=True)
    files = sorted(f for f in os.listdir(tmp_path / "edges.csv") if f.endswith(".csv"))
    lines = [line for f in files for line in open(tmp_path / "edges.csv" / f).read().splitlines()[1:]]
    assert len(files) > 1 and [int(line.split(",")[0]) for line in lines] == list(range(500))
    assert "rangepartitioning" not in numbered._jdf.queryExecution().toString()


def _envelope(sender, i):
    return f"From {sender} Mon Jan  4 10:00:{i:02d} 2016".encode()
