"""MIME decoding of message bodies and RFC 2047 subjects.

The MIME tree is read with the Python standard library's ``email`` package
inside Arrow-batched pandas UDFs; this module adds only the small rules the
archive's parser follows on top of it:

* The body is the first part, depth first, of type text/plain that is not an
  attachment.  A message without Content-Type is text/plain; a file whose
  first line is not a header line is not mail and has no body.
* Base64 ignores characters outside its alphabet and drops an incomplete
  final group; quoted-printable removes soft breaks and decodes ``=XX``;
  other transfer encodings are taken as they are.
* Bytes are read in the declared charset, else ISO-8859-1, with invalid
  sequences becoming U+FFFD.  Nothing here raises on a bad message.
"""

from __future__ import annotations

import binascii
import email
import email.errors
import email.message
import email.policy
import email.utils
import hashlib
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_NOT_BASE64 = re.compile(r"[^A-Za-z0-9+/=]")
_WHOLE_BASE64 = re.compile(r"([A-Za-z0-9+/]{4})*([A-Za-z0-9+/]{3}=|[A-Za-z0-9+/]{2}==)?")
_SOFT_BREAK = re.compile(r"=\r?\n")
_QP_ESCAPE = re.compile(rb"=([0-9A-Fa-f]{2})")
_HEADER_LINE = re.compile(r"[\x21-\x39\x3B-\x7E]+:")
_ENCODED_WORD = re.compile(r"=\?([^?]*?)\?([QqBb])\?(.*?)\?=", re.S)
_NON_ASCII = re.compile(r"[^\x00-\x7F]")


def decode_base64(text: str) -> bytes:
    """Lenient base64: junk characters ignored, an incomplete last group dropped."""
    s = _NOT_BASE64.sub("", text)
    s = s[: len(s) // 4 * 4]
    try:
        return binascii.a2b_base64(s)
    except (binascii.Error, ValueError):
        out = bytearray()
        for i in range(0, len(s), 4):
            try:
                out += binascii.a2b_base64(s[i:i + 4])
            except (binascii.Error, ValueError):
                continue
        return bytes(out)


def decode_quoted_printable(text: str) -> bytes:
    """Soft line breaks removed and ``=XX`` decoded; everything else kept."""
    data = _SOFT_BREAK.sub("", text).encode("latin-1", "replace")
    return _QP_ESCAPE.sub(lambda m: bytes([int(m.group(1), 16)]), data)


def decode_bytes(data: bytes, charset: str | None) -> str:
    """Bytes in their declared charset, else ISO-8859-1; never raises."""
    name = (charset or "").strip().strip('"').split("*", 1)[0] or "iso-8859-1"
    try:
        return data.decode(name, errors="replace")
    except (LookupError, ValueError):
        return data.decode("iso-8859-1")


def _transfer_encoding(part) -> str:
    return str(part.get("Content-Transfer-Encoding", "")).strip().lower()


def _payload_bytes(part) -> bytes:
    payload = part.get_payload()
    if not isinstance(payload, str):
        return b""
    cte = _transfer_encoding(part)
    if cte == "base64":
        return decode_base64(payload)
    if cte == "quoted-printable":
        return decode_quoted_printable(payload)
    return payload.encode("latin-1", "replace")


def _payload_text(part) -> str:
    return decode_bytes(_payload_bytes(part), part.get_content_charset())


def is_mail(text: str) -> bool:
    """Mail starts with a header line; empty files and other text do not."""
    return bool(text) and _HEADER_LINE.match(text) is not None


def _is_unclosed(part, text: str) -> bool:
    """True for a multipart that declares a boundary but never closes it."""
    found = {type(defect) for defect in part.defects}
    if email.errors.StartBoundaryNotFoundDefect in found:
        return re.search(rf"^--{re.escape(part.get_boundary())}--", text, re.M) is None
    return email.errors.CloseBoundaryNotFoundDefect in found


def parse_body(text: str | None) -> tuple[str, bool, list[str]]:
    """``(plain-text body, has an HTML part, errors)`` of one ASCII message text.

    Errors, sorted: ``no_boundary`` and ``unclosed_multipart`` for damaged
    multiparts, ``bad_base64`` for a damaged body, ``unreadable`` for a message
    that the standard library fails on.
    """
    if not text or not is_mail(text):
        return "", False, []
    errors = set()
    try:
        msg = email.message_from_string(text, policy=email.policy.compat32)
        body, has_html = None, False
        for part in msg.walk():
            if part.get_content_maintype() == "multipart":
                if part.get_boundary() is None:
                    errors.add("no_boundary")
                elif _is_unclosed(part, text):
                    errors.add("unclosed_multipart")
            if part.is_multipart():
                continue
            ctype = part.get_content_type()
            if part.get_content_disposition() == "attachment":
                continue
            if ctype == "text/html":
                has_html = True
            elif ctype == "text/plain" and body is None:
                body = _payload_text(part)
                if _transfer_encoding(part) == "base64" and not _WHOLE_BASE64.fullmatch(
                        "".join(part.get_payload().split())):
                    errors.add("bad_base64")
        return (body or ""), has_html, sorted(errors)
    except Exception:
        return "", False, ["unreadable"]


class _WithWholeAttachments(email.message.Message):
    """A message that keeps each attached message or multipart as one text."""

    def get_content_type(self) -> str:
        attached = self.get_content_disposition() == "attachment"
        return "application/octet-stream" if attached else super().get_content_type()


def _file_name(part) -> str | None:
    for param, header in (("filename", "content-disposition"), ("name", "content-type")):
        value = part.get_param(param, None, header)
        if isinstance(value, tuple):  # RFC 2231, with a charset of its own
            return email.utils.collapse_rfc2231_value(value)
        if value is not None:
            return _decode_words(decode_bytes(value.encode("latin-1", "replace"), "utf-8"))
    return None


def list_attachments(raw: bytes | None) -> list[tuple[str | None, str, bytes]]:
    """``(file name, content type, content)`` of each attachment, in stored order.

    A message attached whole is one attachment.  All bytes are kept.  A message
    that the standard library fails on has none; ``parse_body`` reports it.
    """
    text = (raw or b"").decode("latin-1")
    if not is_mail(text):
        return []
    try:
        message = email.message_from_string(text, _class=_WithWholeAttachments, policy=email.policy.compat32)
        return [(_file_name(part), email.message.Message.get_content_type(part), _payload_bytes(part))
                for part in message.walk() if part.get_content_disposition() == "attachment"]
    except Exception:
        return []


def attachment_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Batches of ``path, raw`` to one row per attachment, numbered from 0 per file."""
    for batch in batches:
        found = [(path, n, name, kind, len(content), hashlib.sha256(content).hexdigest())
                 for path, raw in zip(batch["path"], batch["raw"], strict=True)
                 for n, (name, kind, content) in enumerate(list_attachments(raw))]
        yield pd.DataFrame(found, columns=["path", "part_no", "filename", "content_type", "size_bytes", "sha256"])


def decode_header_words(value: str | None) -> str:
    """Decode RFC 2047 words, drop white space between adjacent words, and
    delete every character of code point 128 and above.  None gives ''."""
    return _NON_ASCII.sub("", _decode_words(value)) if value else ""


def _decode_words(value: str) -> str:
    out, pos, prev_word = [], 0, False
    for m in _ENCODED_WORD.finditer(value):
        gap = value[pos:m.start()]
        if not (prev_word and gap.strip() == ""):
            out.append(gap)
        charset, enc, data = m.group(1), m.group(2).upper(), m.group(3)
        if enc == "B":
            raw = decode_base64(data)
        else:
            raw = decode_quoted_printable(data.replace("_", " "))
        out.append(decode_bytes(raw, charset))
        pos, prev_word = m.end(), True
    out.append(value[pos:])
    return "".join(out)


BODY_TYPE = T.StructType([
    T.StructField("body", T.StringType(), False),
    T.StructField("has_html", T.BooleanType(), False),
    T.StructField("errors", T.ArrayType(T.StringType()), False),
])


@F.pandas_udf(BODY_TYPE)
def _body_udf(texts: pd.Series) -> pd.DataFrame:
    parsed = [parse_body(t) for t in texts]
    return pd.DataFrame(parsed, columns=["body", "has_html", "errors"])


@F.pandas_udf(T.StringType())
def _subject_udf(values: pd.Series) -> pd.Series:
    return values.map(decode_header_words)


def mime_body(ascii_text: Column) -> Column:
    """``struct<body, has_html, errors>`` of a message text with non-ASCII bytes deleted."""
    return _body_udf(ascii_text)


def decode_subject(subject_header: Column) -> Column:
    """Plain ASCII subject from a raw Subject header value; missing gives ''."""
    return _subject_udf(subject_header)
