"""Customer keys and category labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from txnwatch.config import MISSING_KEY_TOKENS


def is_missing_key(c: Column) -> Column:
    """True when a key is null or one of the exact 'no key' texts."""
    return c.isNull() | c.cast("string").isin(*MISSING_KEY_TOKENS)


def present_key(c: Column) -> Column:
    """The key as given, or null when it is missing.  Exact text: case and
    white space are kept, so 'CU-1 ' and 'CU-1' stay different customers."""
    return F.when(~is_missing_key(c), c)


def trimmed_key(c: Column) -> Column:
    """The key without outer white space, or null when it is missing."""
    return present_key(F.regexp_replace(c, r"^\s+|\s+$", ""))


def normalize_label(c: Column) -> Column:
    """Outer white space trimmed, then lower-cased by Unicode rules, so
    'TÜRKIYE ' and 'Türkiye' agree.  Null stays null."""
    return F.lower(F.regexp_replace(c, r"^\s+|\s+$", ""))
