"""Header lookups, MIME bodies, subjects and whole-message parsing.

The messages below are made up for the tests.
"""

from __future__ import annotations

import base64
import hashlib

import mail_rules as R
from pyspark.sql import functions as F

from maillens.functions import mime
from maillens.operators import messages as M

WORKED = (b"Date: Mon, 1 Jan 2024 10:00:00 -0500\n"
          b"From: Ann <Ann@x.com>\n"
          b"To: bob@x.com,\n"
          b" \"Cy\" <cy@x.com>\n"
          b"Cc: dee@x.com\n"
          b"Subject: =?utf-8?q?Re:_caf=C3=A9_plan?=\n"
          b"Content-Type: text/plain; charset=utf-8\n"
          b"Content-Transfer-Encoding: quoted-printable\n"
          b"\n"
          b"Hi Bob, the bud=\n"
          b"get is <b>ready</b>.\n")


def raw_frame(spark, items):
    return spark.createDataFrame([(p, bytearray(b) if b is not None else None) for p, b in items],
                                 "path string, raw binary")


def test_worked_message(spark):
    out = M.parse_messages(raw_frame(spark, [("m1", WORKED)])).first()
    assert out["date"] == "Mon, 1 Jan 2024 10:00:00 -0500"
    assert out["from_addrs"] == ["Ann@x.com"]
    assert out["to_addrs"] == ["bob@x.com", "cy@x.com"]
    assert out["message"] == "Re: caf plan Hi Bob the budget is ready."


def test_headers_case_folding_and_repeats(spark):
    raw = (b"subject: first\r\nDATE: d1\r\nTo: a@x.com,\r\n\tb@x.com\r\nTo: later@x.com\r\n"
           b"From: \xc3\xa9e <e@x.com>\r\n\r\nDate: in body\r\n")
    out = M.extract_headers(raw_frame(spark, [("m", raw)])).first()
    assert out["date"] == "d1"
    assert out["to_hdr"] == "a@x.com,\tb@x.com"
    assert out["from_hdr"] == "e <e@x.com>"


def test_headers_missing_and_empty_file(spark):
    out = M.extract_headers(raw_frame(spark, [("e", b""), ("n", None), ("x", b"[ini]\nk=v\n")]))
    for r in out.collect():
        assert (r["date"], r["from_hdr"], r["to_hdr"]) == (None, None, None)


def test_headers_match_rules_on_archive(spark, small_dir):
    raw = spark.read.parquet(f"{small_dir}/raw_mail.parquet").select("path", "raw")
    got = {r["path"]: r for r in M.extract_headers(raw).collect()}
    for r in raw.collect():
        h = R.headers(bytes(r["raw"]) if r["raw"] is not None else None)
        g = got[r["path"]]
        assert (g["date"], g["from_hdr"], g["to_hdr"]) == (h.get("date"), h.get("from"), h.get("to"))


def test_base64_rules():
    assert mime.decode_base64("QUJD\nRA") == b"ABC"          # incomplete last group dropped
    assert mime.decode_base64("Q U*J#D") == b"ABC"           # junk ignored
    assert mime.decode_base64("QQ==") == b"A"
    assert mime.decode_base64("") == b""


def test_quoted_printable_rules():
    assert mime.decode_quoted_printable("a=3Db=\r\nc=\nd=zz") == b"a=bcd=zz"


def test_subject_words():
    assert mime.decode_header_words("=?UTF-8?B?Y2Fmw6k=?= =?utf-8?q?_ok?=") == "caf ok"
    assert mime.decode_header_words("Re: =?iso-8859-1?Q?caf=E9?= x") == "Re: caf x"
    assert mime.decode_header_words("plain  text") == "plain  text"
    assert mime.decode_header_words(None) == ""
    assert mime.decode_header_words("=?bogus-charset?Q?a?=") == "a"


def test_body_parts():
    html_first = (b"Content-Type: multipart/alternative; boundary=XX\n\n--XX\n"
                  b"Content-Type: text/html\n\n<p>h</p>\n--XX\n"
                  b"Content-Type: text/plain; charset=utf-8\n\nplain body\n--XX--\n")
    attach = (b"Content-Type: multipart/mixed; boundary=B\n\n--B\n"
              b"Content-Type: text/plain\nContent-Disposition: attachment\n\nnot me\n--B\n"
              b"Content-Type: text/plain\n\nme\n--B--\n")
    unclosed = (b"Content-Type: multipart/mixed; boundary=B\n\n--B\n"
                b"Content-Type: text/plain\n\nkept part\n")
    b64 = (b"Content-Type: text/plain; charset=utf-8\nContent-Transfer-Encoding: base64\n\n"
           + base64.b64encode("héllo".encode()) + b"\n")
    html_only = b"Content-Type: text/html\n\n<p>x</p>\n"
    latin = b"Content-Type: text/plain\n\ncaf\xe9\n"
    cases = [(html_first, "plain body", True), (attach, "me", False),
             (unclosed, "kept part", False), (b64, "héllo", False), (html_only, "", True),
             (b"no headers here\n", "", False), (b"", "", False)]
    for raw, body, has_html in cases:
        text = bytes(x for x in raw if x < 128).decode("ascii")
        assert mime.parse_body(text)[:2] == (body, has_html), raw
    assert mime.parse_body(bytes(x for x in latin if x < 128).decode())[0] == "caf\n"


def test_html_only_and_quarantine(spark):
    raws = [("h", b"Subject: only html\nContent-Type: text/html\n\n<p>x</p>\n"),
            ("p", b"Subject: plain\n\nbody\n"),
            ("e", b""),
            ("i", b"[section]\nkey=value\n")]
    df = raw_frame(spark, raws)
    assert [tuple(r) for r in M.html_only_messages(df).collect()] == [("h", "only html")]
    q = {r["path"]: r["reason"] for r in M.quarantined_files(df).collect()}
    assert q == {"e": "empty", "i": "no_headers"}


def test_parse_is_same_for_equal_bytes(spark, small_dir):
    raw = spark.read.parquet(f"{small_dir}/raw_mail.parquet").select("path", "raw")
    parsed = M.parse_messages(raw)
    keyed = parsed.join(raw.select("path", F.sha2("raw", 256).alias("h")), "path")
    groups = keyed.groupBy("h").agg(F.countDistinct("date", "message").alias("n"),
                                    F.count(F.lit(1)).alias("c"))
    assert groups.where(F.col("n") > 1).count() == 0
    assert all(r["message"].isascii() for r in parsed.select("message").collect())
    assert parsed.where(F.col("message") == "").count() == 0


# A made-up message with one attachment of each kind.
ATTACHED = (b'Content-Type: multipart/mixed; boundary="b"\n\n--b\nContent-Type: text/plain\n\nhi\n'
            b"--b\nContent-Type: Text/CSV; name=\"n.csv\"\nContent-Disposition: ATTACHMENT\n\n1,\xe9\n"
            b"--b\nContent-Disposition: attachment; filename*=utf-8''caf%C3%A9.txt\nContent-Transfer-Encoding: base64\n\naGk=\n"
            b"--b\nContent-Type: message/rfc822\nContent-Disposition: attachment; filename=\"=?utf-8?Q?=C3=A9?=\"\n\n"
            b"Subject:x\nContent-Disposition: attachment\n\nin\n--b--\n")


def test_attachment_inventory(spark):
    raw = spark.createDataFrame([("a", ATTACHED), ("b", b""), ("c", None), ("d", ATTACHED[:-6])], "path string, raw binary")
    rows = M.attachment_inventory(raw).orderBy("path", "part_no").collect()
    want = [("n.csv", "text/csv", b"1,\xe9"), ("café.txt", "text/plain", b"hi"),
            ("é", "message/rfc822", b"Subject:x\nContent-Disposition: attachment\n\nin")]
    expected = [(0, *want[0]), (1, *want[1]), (2, *want[2])]
    assert [tuple(r)[1:] for r in rows if r["path"] == "a"] == [
        (n, name, kind, len(data), hashlib.sha256(data).hexdigest()) for n, name, kind, data in expected]
    assert [r["part_no"] for r in rows if r["path"] == "d"] == [0, 1, 2]


def test_parse_errors(spark):
    # Deliberately damaged messages, made up for the test.
    files = {
        "fine": b'Content-Type: multipart/mixed; boundary="b"\n\n--b\n\nhi\n--b--\n',
        "open": b'Content-Type: multipart/mixed; boundary="b"\n\n--b\nContent-Transfer-Encoding: base64\n\naGk=a\n',
        "bare": b"Content-Type: multipart/mixed\n\nhi\n",
        "blank": b"Content-Transfer-Encoding: base64\n\n\n",
    }
    raw = spark.createDataFrame(list(files.items()), "path string, raw binary")
    got = M.parse_errors(M.parse_messages(raw, extra=("body", "errors"))).collect()
    assert {tuple(r) for r in got} == {("open", "bad_base64", 2), ("open", "unclosed_multipart", 2), ("bare", "no_boundary", 0)}


def test_messages_that_the_parser_fails_on_have_no_attachments():
    """Both messages are damaged on purpose."""
    nested = "".join(f"Content-Type: multipart/mixed; boundary=b{i}\n\n--b{i}\n" for i in range(1000))
    number = f"From: a@x.com\nContent-Disposition: attachment; filename*{'9' * 5000}=x\n\nbody\n"
    for text in (f"From: a@x.com\n{nested}", number):
        assert mime.list_attachments(text.encode()) == []
        assert mime.parse_body(text)[2] in (["unreadable"], [])
