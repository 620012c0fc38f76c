"""Reading the ``Date`` header text of exported messages as an instant.

Archives carry dates in several shapes: RFC 2822 with or without a leading
weekday (``Sat, 11 Jan 2014 20:21:39 -0800``), sometimes followed by a zone
comment (``(UTC)``); ISO text with no zone (``2014-02-09 08:43:19``); and a
long form from some clients (``Friday, March 28, 2014 02:21 AM``).  A text
with no zone is read as UTC.  Anything else, including the text ``None`` the
export writes for a missing header, reads as null.

Everything is a native expression (``try_to_timestamp`` over a few
patterns), so it runs in generated code with no Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from maillens.functions.text import WHITE_SPACE_CHARACTERS

# Patterns tried in order, after the weekday and any trailing comment are
# removed.  Zone-less shapes get " +0000" appended before matching.
ZONED_PATTERNS = ("d MMM yyyy HH:mm:ss Z", "d MMM yyyy HH:mm Z")
ZONELESS_PATTERNS = ("yyyy-MM-dd HH:mm:ss", "yyyy-MM-dd'T'HH:mm:ss", "MMMM d, yyyy hh:mm a",
                     "MMMM d, yyyy hh:mm:ss a")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sent_instant(date_text: str | Column) -> Column:
    """The header's instant as a timestamp, or null when it cannot be read."""
    s = F.trim(_col(date_text))
    s = F.regexp_replace(s, r"\s*\([^)]*\)\s*$", "")       # trailing zone comment
    s = F.regexp_replace(s, r"^[A-Za-z]+,\s*", "")         # leading weekday
    s = F.regexp_replace(s, r"\s+", " ")
    zoned = [F.try_to_timestamp(s, F.lit(p)) for p in ZONED_PATTERNS]
    utc = F.concat(s, F.lit(" +0000"))
    zoneless = [F.try_to_timestamp(utc, F.lit(p + " Z")) for p in ZONELESS_PATTERNS]
    return F.coalesce(*zoned, *zoneless)


# The shapes mailers write most: RFC 2822 with seconds and a zone, ISO and the long form.
COMMON_DATE = (r"(?i)^(([a-z]+, *)?\d{1,2} [a-z]{3} \d{4} \d\d:\d\d:\d\d [+-]\d{4}( *\([^()]*\))?"
               r"|\d{4}-\d\d-\d\d \d\d:\d\d:\d\d"
               r"|[a-z]+, [a-z]+ \d{1,2}, \d{4} \d\d:\d\d [ap]m)$")


def header_instant(date_text: str | Column) -> Column:
    """Like ``sent_instant``, but null for all but the three shapes of ``COMMON_DATE``.

    Case and outer white space do not matter.
    """
    s = F.btrim(_col(date_text), F.lit(WHITE_SPACE_CHARACTERS))
    return F.when(s.rlike(COMMON_DATE), sent_instant(s))


def utc_month(instant: str | Column, session_time_zone: str) -> Column:
    """``yyyy-MM`` of the instant on the UTC calendar.

    Spark renders timestamps in the session time zone; shifting by that
    zone's offset first makes the rendering show UTC wall-clock time.
    """
    return F.date_format(F.to_utc_timestamp(_col(instant), session_time_zone), "yyyy-MM")


def utc_day(instant: str | Column, session_time_zone: str) -> Column:
    """The date of the instant on the UTC calendar."""
    return F.to_date(F.to_utc_timestamp(_col(instant), session_time_zone))
