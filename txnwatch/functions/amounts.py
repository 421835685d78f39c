"""Cleaning of amount text.

Rule: remove every ',' and '$', trim outer white space, and accept the rest
only if it reads in full as a decimal number (optional sign, digits with at
most one '.', optional exponent).  Anything else -- null, empty, junk such as
'(5)', '12d', '1_000', 'USD 500' -- and non-finite or overflowing values give
null.  Spark's own cast would accept '12d' and 'nan', so the text is checked
against a pattern before the cast.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType

# A decimal number as accepted by the cleaning rule.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# Text that names a non-finite value: nan, inf or infinity, any case, signed.
NON_FINITE_PATTERN = r"^[+-]?([nN][aA][nN]|[iI][nN][fF]([iI][nN][iI][tT][yY])?)$"
# Characters the cleaning rule removes before parsing.
STRIPPED_CHARS = "[,$]"
OUTER_SPACE = r"^\s+|\s+$"

INFINITY = float("inf")


# The same rule with optional outer white space, the number in group 1.
PADDED_NUMBER_PATTERN = r"^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$"


def stripped_amount_text(c: Column) -> Column:
    """The amount text without ',' and '$' and without outer white space."""
    return F.regexp_replace(F.regexp_replace(c.cast("string"), STRIPPED_CHARS, ""), OUTER_SPACE, "")


def parsed_amount(c: Column, source_type: DataType | None = None) -> Column:
    """The amount as a double if its text reads as a number (possibly
    infinite after overflow), else null.  Each regex runs once per row: the
    anchored pattern both checks and extracts, and an empty extract fails
    the cast."""
    if isinstance(source_type, NumericType):
        return c.cast("double")
    text = F.regexp_replace(c.cast("string"), STRIPPED_CHARS, "")
    return F.regexp_extract(text, PADDED_NUMBER_PATTERN, 1).try_cast("double")


def finite_values(c: Column) -> Column:
    """A zero- or one-element array holding `c` when it is a finite number.
    Binding the value into an array evaluates `c` once, however often the
    check reads it."""
    return F.filter(F.array(c), lambda v: F.abs(v) < F.lit(INFINITY))


def clean_amount(c: Column, source_type: DataType | None = None) -> Column:
    """Cleaned amount as a double, null when the text does not clean.

    When the column is already numeric the text round trip is skipped and only
    non-finite values are dropped.
    """
    return F.get(finite_values(parsed_amount(c, source_type)), 0)


def amount_failure_reason(c: Column) -> Column:
    """Why an amount does not clean: 'missing', 'non_finite' or 'not_a_number'.

    Null for amounts that clean.
    """
    trimmed = F.regexp_replace(c, OUTER_SPACE, "")
    text = stripped_amount_text(c)
    parsed = F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))
    return (
        F.when(c.isNull() | (trimmed == ""), F.lit("missing"))
        .when(text.rlike(NON_FINITE_PATTERN), F.lit("non_finite"))
        .when(parsed.isNotNull() & ~(F.abs(parsed) < F.lit(INFINITY)), F.lit("non_finite"))
        .when(parsed.isNull(), F.lit("not_a_number"))
    )
