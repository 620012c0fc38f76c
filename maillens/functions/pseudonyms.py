"""Pseudonyms for e-mail addresses, as native column expressions."""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import Column
from pyspark.sql import functions as F

from maillens.functions.text import ADDRESS_PATTERN

DOMAIN = "pseudonym.invalid"


def pseudonym(address: Column, secret: str) -> Column:
    """An address made of the keyed digest (HMAC-SHA-256) of ``address`` in lower case.

    Without the secret it can't be worked out from the address, not even by trying
    all likely addresses.
    """
    key = sha256(secret.encode("utf-8")).digest().ljust(64, b"\0")
    inner, outer = (F.lit(bytes(b ^ pad for b in key)) for pad in (0x36, 0x5C))
    digest = F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, F.encode(F.lower(address), "UTF-8")), 256))), 256)
    return F.concat(F.lit("p"), F.substring(digest, 1, 40), F.lit("@" + DOMAIN))


def replace_addresses(text: str | Column, secret: str) -> Column:
    """The text with a pseudonym for each address; all else stays, and null stays null."""
    c = F.col(text) if isinstance(text, str) else text
    between = F.split(c, ADDRESS_PATTERN, -1)
    found = F.regexp_extract_all(c, F.lit(ADDRESS_PATTERN), 0)
    # There is one more text between addresses than addresses.
    return F.array_join(F.zip_with(between, found, lambda rest, address: F.concat(
        rest, F.coalesce(pseudonym(address, secret), F.lit("")))), "")
