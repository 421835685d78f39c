"""Column -> Column helpers.  All are built-in Spark expressions, so they stay
inside whole-stage code generation."""

from txnwatch.functions.amounts import amount_failure_reason, clean_amount
from txnwatch.functions.keys import is_missing_key, normalize_label, present_key
from txnwatch.functions.dates import parse_value_date
from txnwatch.functions.text import (
    decimal_text,
    fixed2,
    is_failure_message,
    summary_text,
)

__all__ = [
    "amount_failure_reason",
    "clean_amount",
    "decimal_text",
    "fixed2",
    "is_failure_message",
    "is_missing_key",
    "normalize_label",
    "parse_value_date",
    "present_key",
    "summary_text",
]
