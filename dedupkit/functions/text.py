"""Normalization of text keys before comparing them.

All of these are JVM-side expressions except Unicode NFC, which Spark does
not provide; it runs as a vectorized pandas UDF over Arrow batches.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# The action names an event collector may send, in lower case.
ACTION_TYPES = ("page_view", "search", "add_to_cart", "purchase", "login", "logout", "share", "scroll")

# Characters stripped from both ends of keys: space, tab, line feed, carriage return.
EDGE_SPACE = " \t\n\r"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_edges(c: str | Column) -> Column:
    """Remove spaces, tabs and line breaks at both ends."""
    return F.btrim(_col(c), F.lit(EDGE_SPACE))


def normalized_token(c: str | Column) -> Column:
    """Trim white space at both ends, then lower-case: ' PURCHASE\\t' -> 'purchase'."""
    return F.lower(strip_edges(c))


@F.pandas_udf(StringType())
def nfc(s: pd.Series) -> pd.Series:
    """Unicode canonical composition (NFC) of each string; NULL stays NULL."""
    return s.map(lambda v: unicodedata.normalize("NFC", v) if isinstance(v, str) else v)


def normalized_email(c: str | Column) -> Column:
    """Trimmed, NFC-composed, lower-cased address; empty results become NULL."""
    e = F.lower(nfc(strip_edges(c)))
    return F.when(e != "", e)


def phone_key(c: str | Column) -> Column:
    """The last ten digits of a phone number, ignoring every non-digit.

    Numbers with fewer than ten digits give NULL, so they link nothing.
    """
    digits = F.regexp_replace(_col(c), r"[^0-9]", "")
    return F.when(F.length(digits) >= 10, F.substring(digits, -10, 10))


def text_form(c: str | Column) -> Column:
    """Lower-cased text with each run of white space collapsed to one space, trimmed."""
    return F.btrim(F.regexp_replace(F.lower(_col(c)), r"[ \t\r\n]+", " "), F.lit(" "))


def url_page(c: str | Column) -> Column:
    """A URL up to, not including, its first '?'."""
    return F.substring_index(_col(c), "?", 1)


def url_parameter(c: str | Column, name: str) -> Column:
    """The value of a URL's first parameter ``name``, as written; NULL if there is none or it is empty."""
    address = F.substring_index(_col(c), "#", 1)
    query = F.when(F.contains(address, F.lit("?")), F.regexp_replace(address, r"\A[^?]*\?", ""))
    given = F.filter(F.split(query, "&"), lambda p: (p == name) | p.startswith(f"{name}="))
    value = F.substr(F.get(given, F.lit(0)), F.lit(len(name) + 2))
    return F.when(value != "", value)
