"""Column expressions that clean message text.

Nearly all of them are native Spark expressions (regular expressions,
``translate``, higher-order array functions), so they need no Python worker.
There are two exceptions.  HTML entity decoding follows the HTML5 reference
table exactly and runs as an Arrow-batched pandas UDF over rows that contain
``&``.  Splitting into tokens, dropping stop words and replacing words work on
whole Arrow batches, many times faster than a function call for each token.
"""

from __future__ import annotations

import html

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Python's notion of white space (``str.isspace``): Unicode White_Space plus
# the four ASCII information separators.
WHITE_SPACE = r"\s\x{1C}-\x{1F}"
# The same characters one by one: those Python's str.isspace accepts.
WHITE_SPACE_CHARACTERS = "".join(chr(c) for c in range(0x3001) if chr(c).isspace())
NON_BLANK = rf"(?U)[^{WHITE_SPACE}]"

# Line boundaries of ``str.splitlines``.
LINE_BREAK = r"\r\n|[\n\r\x{0B}\x{0C}\x{1C}\x{1D}\x{1E}\x{85}\x{2028}\x{2029}]"

# The 32 ASCII punctuation marks minus '@' and '.', kept because they belong
# to addresses; each one, and CR, LF and tab, becomes a space in a body.
BODY_PUNCTUATION = "!\"#$%&'()*+,-/:;<=>?[\\]^_`{|}~"
BODY_BLANKED = "\r\n\t" + BODY_PUNCTUATION

# Markup that never shows as text: script and style elements with their
# content, comments, and any tag.  Each is deleted with nothing in its place.
HTML_MARKUP = (r"(?is)<script.*?</script>|<style.*?</style>|<!--.*?-->"
               r"|<[a-z/!?][^>]*>")

# An e-mail address as the parser recognises it (ASCII word characters, dots
# and hyphens on both sides of '@').
ADDRESS_PATTERN = r"[\w.-]+@[\w.-]+"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_non_blank(c: str | Column) -> Column:
    """True when the text holds at least one non-white-space character."""
    return _col(c).rlike(NON_BLANK)


def latin1_text(raw: str | Column) -> Column:
    """Binary to text, one character per byte (never fails on bad UTF-8)."""
    return F.decode(_col(raw), "ISO-8859-1")


def strip_non_ascii(c: str | Column) -> Column:
    """Delete every character of code point 128 and above; null gives ''."""
    return F.regexp_replace(F.coalesce(_col(c), F.lit("")), r"[^\x00-\x7F]", "")


def ascii_bytes_text(raw: str | Column) -> Column:
    """Raw bytes with every byte of 128 and above deleted, read as ASCII."""
    return strip_non_ascii(latin1_text(raw))


def strip_tags(c: str | Column) -> Column:
    """Delete script and style elements, comments and tags (no separator)."""
    return F.regexp_replace(_col(c), HTML_MARKUP, "")


@F.pandas_udf(T.StringType())
def _unescape_html(texts: pd.Series) -> pd.Series:
    return texts.map(lambda s: html.unescape(s) if isinstance(s, str) else s)


def unescape_html(c: str | Column) -> Column:
    """Decode HTML5 named and numeric character references.

    Only rows holding '&' can change; the others skip the decoder's work
    (the Python step itself still sees every row of the batch).
    """
    c = _col(c)
    return F.when(F.instr(c, "&") > 0, _unescape_html(c)).otherwise(c)


def strip_html(c: str | Column) -> Column:
    """Visible text of HTML: markup deleted, then character references decoded."""
    return unescape_html(strip_tags(c))


def join_lines(c: str | Column) -> Column:
    """Flatten text to one line.

    Cut at line breaks and at every two consecutive spaces, trim each piece of
    white space, drop empty pieces and join the rest with one space.  Tabs
    inside a piece stay.  Null gives null.
    """
    pieces = F.split(_col(c), rf"{LINE_BREAK}| {{2}}", -1)
    trimmed = F.transform(pieces, lambda p: F.btrim(p, F.lit(WHITE_SPACE_CHARACTERS)))
    return F.array_join(F.filter(trimmed, lambda p: F.length(p) > 0), " ")


def clean_body(c: str | Column) -> Column:
    """Blank CR, LF, tab and punctuation other than '@' and '.', then shrink runs.

    A run of n spaces becomes ceil(n/4) spaces; nothing is trimmed.  Null
    gives null.
    """
    blanked = F.translate(_col(c), BODY_BLANKED, " " * len(BODY_BLANKED))
    return F.regexp_replace(blanked, " {1,4}", " ")


def extract_addresses(c: str | Column, pattern: str = ADDRESS_PATTERN) -> Column:
    """Every non-overlapping address match, left to right; null gives []."""
    return F.coalesce(F.regexp_extract_all(_col(c), F.lit(pattern), 0),
                      F.array().cast("array<string>"))


def compose_message(subject: str | Column, body: str | Column) -> Column:
    """Subject, one space, body; the space is always there."""
    return F.concat(F.coalesce(_col(subject), F.lit("")), F.lit(" "),
                    F.coalesce(_col(body), F.lit("")))


def clean_message_body(body: str | Column) -> Column:
    """The parser's body pipeline: strip HTML, join lines, blank punctuation,
    delete non-ASCII."""
    return strip_non_ascii(clean_body(join_lines(strip_html(body))))


def _lists(words: pa.Array, parents: pa.Array, like: pa.Array) -> pa.ListArray:
    """``words`` as one list for each row of ``like``; ``parents`` tells the row of each word."""
    sizes = np.bincount(parents.to_numpy(zero_copy_only=False), minlength=len(like))
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)), pa.int32()), words, mask=like.is_null())


def tokenize(c: str | Column, min_len: int = 3) -> Column:
    """Split at single spaces, keep ASCII letters only, lower-case, keep long pieces.

    Non-letters are deleted inside a piece, not split on ('bob@x.com' gives
    'bobxcom').  Order and repeats are kept; null gives [].
    """
    @F.arrow_udf("array<string>")
    def tokens(texts: pa.Array) -> pa.Array:
        letters = pc.replace_substring_regex(texts.cast(pa.binary()), "[^A-Za-z ]+", "").cast(pa.string())
        pieces = pc.split_pattern(pc.ascii_lower(letters), " ")
        words = pieces.flatten()
        long = pc.greater_equal(pc.binary_length(words), min_len)
        return _lists(words.filter(long), pc.list_parent_indices(pieces).filter(long), pieces)

    return tokens(F.coalesce(_col(c), F.lit("")))


def drop_stopwords(words: str | Column, stop_words) -> Column:
    """Remove tokens on the stop list; order and repeats of the rest stay."""
    stop = pa.array(sorted(set(stop_words)), pa.string())

    @F.arrow_udf("array<string>")
    def kept(lists: pa.Array) -> pa.Array:
        found = lists.flatten()
        keep = pc.and_(found.is_valid(), pc.invert(pc.is_in(found, value_set=stop)))
        return _lists(found.filter(keep), pc.list_parent_indices(lists).filter(keep), lists)

    return kept(_col(words))


def replace_words(words: str | Column, changes: dict[str, str]) -> Column:
    """Each token that is a key of ``changes`` replaced by its value; order and repeats stay."""
    old, new = pa.array(changes.keys(), pa.string()), pa.array(changes.values(), pa.string())

    @F.arrow_udf("array<string>")
    def replaced(lists: pa.Array) -> pa.Array:
        found = lists.flatten()
        return _lists(pc.coalesce(new.take(pc.index_in(found, value_set=old)), found), pc.list_parent_indices(lists), lists)

    return replaced(_col(words))
