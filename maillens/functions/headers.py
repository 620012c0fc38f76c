"""Header lookups on raw message text, as native Column expressions.

The header block is the text before the first empty line (a line holding
nothing or only CR).  A header line is ``Name: value``; lines starting with a
space or tab continue the previous header.  A lookup takes the first header
whose name matches ignoring case, appends its continuation lines, deletes CR
and LF and trims white space.  A missing header gives null.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from maillens.functions.text import ascii_bytes_text

# Everything up to the first empty line, or the whole text if there is none.
_BLOCK = r"(?s)^(.*?)(?:\n\r?\n|\n\r?\z|\z)"

# A header line: a name of printable ASCII without space or colon, then ':'.
HEADER_LINE = r"^[\x21-\x39\x3B-\x7E]+:"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def header_block(text: str | Column) -> Column:
    """The header block with one header per line, each after an LF.

    Continuation lines are joined to their header here, once, so that a header
    folded over any number of lines is matched as a single one.
    """
    block = F.regexp_extract(F.concat(F.lit("\n"), _col(text)), _BLOCK, 1)
    return F.regexp_replace(block, r"\r?\n(?=[ \t])", "")


def header_value(block: Column, name: str) -> Column:
    """The first ``name`` header of a block (from ``header_block``), or null."""
    pattern = rf"(?i)\n{re.escape(name)}:([^\n]*)"
    first = F.get(F.regexp_extract_all(block, F.lit(pattern), 1), 0)
    return F.btrim(F.translate(first, "\r", ""), F.lit(" \t\n\x0b\f"))


def extract_headers(raw: str | Column, names=("Date", "From", "To")) -> list[Column]:
    """Header values of raw bytes, after deleting bytes of 128 and above."""
    block = header_block(ascii_bytes_text(raw))
    return [header_value(block, n) for n in names]


def starts_with_header(text: str | Column) -> Column:
    """True when the first line is a header line."""
    return _col(text).rlike(HEADER_LINE)
