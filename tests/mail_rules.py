"""Plain-Python statements of the parsing rules, used as brute-force oracles.

Each function restates one rule directly and slowly, row by row, so tests
can compare the Spark jobs with it on small inputs.
"""

from __future__ import annotations

import html
import re

PUNCT = "!\"#$%&'()*+,-/:;<=>?[\\]^_`{|}~"


def ascii_text(raw: bytes | None) -> str:
    if raw is None:
        return ""
    return bytes(b for b in raw if b < 128).decode("ascii")


def headers(raw: bytes | None) -> dict:
    text = ascii_text(raw)
    block = []
    for line in text.split("\n"):
        if line in ("", "\r"):
            break
        block.append(line)
    found = []
    for line in block:
        if line[:1] in (" ", "\t"):
            if found:
                found[-1][1] += "\n" + line
            continue
        if ":" in line:
            name, value = line.split(":", 1)
            found.append([name, value])
    out = {}
    for name, value in found:
        key = name.lower()
        if key not in out:
            out[key] = value.replace("\r", "").replace("\n", "").strip(" \t\x0b\x0c")
    return out


def addresses(value: str | None) -> list:
    if value is None:
        return []
    return re.findall(r"[A-Za-z0-9_.-]+@[A-Za-z0-9_.-]+", value)


def clean_body(s: str | None):
    if s is None:
        return None
    for ch in "\r\n\t" + PUNCT:
        s = s.replace(ch, " ")
    s = s.replace("  ", " ").replace("  ", " ")
    return s


def join_lines(s: str | None):
    if s is None:
        return None
    lines = (line.strip() for line in s.splitlines())
    chunks = (piece.strip() for line in lines for piece in line.split("  "))
    return " ".join(c for c in chunks if c)


def strip_html(s: str | None):
    if s is None:
        return None
    pat = re.compile(r"<script.*?</script>|<style.*?</style>|<!--.*?-->|<[a-z/!?][^>]*>",
                     re.I | re.S)
    return html.unescape(pat.sub("", s))


def strip_non_ascii(s: str | None) -> str:
    if s is None:
        return ""
    return "".join(c for c in s if ord(c) < 128)


def tokenize(s: str | None, min_len: int = 3) -> list:
    out = []
    for piece in (s or "").split(" "):
        w = re.sub(r"[^A-Za-z]", "", piece).lower()
        if len(w) >= min_len:
            out.append(w)
    return out
