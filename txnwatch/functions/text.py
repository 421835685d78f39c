"""Number formatting and fixed text fragments of evidence, prompts and logs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from txnwatch.config import CONNECTION_FAILED_PREFIX, PROCESS_ERROR_PREFIX


def fixed2(c: Column, missing: str | None = None) -> Column:
    """Exactly two decimals, no grouping, never exponent form (12000000.00).

    Rounds half to even on the decimal value first, so the printed digits are
    the rounded number's own digits.
    """
    # format_string renders null as the text 'null', so nulls stay null here.
    text = F.when(c.isNotNull(), F.format_string("%.2f", F.bround(c.cast("double"), 2)))
    return text if missing is None else F.coalesce(text, F.lit(missing))


def decimal_text(c: Column) -> Column:
    """Shortest decimal text of a number already rounded to two places, with
    at least one decimal: 2.1 (not 2.10), 12.0, 2.13."""
    text = F.format_string("%.2f", c.cast("double"))
    return F.when(c.isNotNull(), F.regexp_replace(text, "(\\.[0-9])0$", "$1"))


def summary_text(c: Column, length: int = 100) -> Column:
    """The first `length` characters followed by '...', even when shorter."""
    return F.concat(F.substring(F.coalesce(c, F.lit("")), 1, length), F.lit("..."))


def is_failure_message(c: Column) -> Column:
    """A drafted narrative that is really the message of a failed call."""
    return c.startswith(PROCESS_ERROR_PREFIX) | c.startswith(CONNECTION_FAILED_PREFIX)
