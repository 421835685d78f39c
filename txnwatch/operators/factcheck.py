"""Rule-based checks of drafted narratives against their transaction.

The id must appear as a whole token (no letter or digit adjacent), the
amount must be quoted (rounded to two decimals, grouping commas allowed),
and every other number must be one the record supports: the id, the amount,
z, the risk score, or the year, month or day of the value date.  Numbers are
maximal runs of digits, ',' and '.' that start and end with a digit.  The
rules cannot catch invented prose, only invented figures.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NUMBER_RUN = r"[0-9](?:[0-9,.]*[0-9])?"


def numbers_in(text: Column) -> Column:
    """Every number quoted in `text`, as doubles, in order of appearance."""
    runs = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(NUMBER_RUN), 0)
    parsed = F.transform(runs, lambda r: F.regexp_replace(r, ",", "").try_cast("double"))
    return F.filter(parsed, lambda x: x.isNotNull())


def id_appears(text: Column, tid: Column) -> Column:
    """The id occurs in the text with no letter or digit next to it."""
    quoted = F.concat(F.lit("\\Q"), F.replace(tid, F.lit("\\E"), F.lit("\\E\\\\E\\Q")), F.lit("\\E"))
    pattern = F.concat(F.lit("(?<![\\p{L}\\p{N}])"), quoted, F.lit("(?![\\p{L}\\p{N}])"))
    return F.coalesce(F.regexp(F.coalesce(text, F.lit("")), pattern), F.lit(False))


def fact_check(
    drafts: DataFrame,
    narrative: str = "narrative",
    tid: str = "transaction_id",
    has_facts: str = "_has_facts",
    amount: str = "amount",
    z: str = "deviation_score",
    risk: str = "risk_score",
    value_date: str = "value_date",
) -> DataFrame:
    """Add id_ok, amount_ok, unsupported and verdict to drafts joined with
    their facts (null fact columns when no transaction matched)."""
    nums = numbers_in(F.col(narrative))
    rounded_amount = F.bround(F.col(amount), 2)
    vd = F.col(value_date)
    allowed = F.filter(
        F.array(
            F.col(tid).try_cast("double"),
            rounded_amount,
            F.bround(F.col(z), 2),
            F.bround(F.col(risk), 2),
            F.year(vd).cast("double"),
            F.month(vd).cast("double"),
            F.dayofmonth(vd).cast("double"),
        ),
        lambda x: x.isNotNull(),
    )
    id_ok = id_appears(F.col(narrative), F.col(tid))
    amount_ok = F.coalesce(F.exists(nums, lambda x: x == rounded_amount), F.lit(False))
    unsupported = F.array_sort(F.array_distinct(F.filter(nums, lambda x: ~F.array_contains(allowed, x))))
    verdict = (
        F.when(~F.col(has_facts), F.lit("no_transaction"))
        .when(id_ok & amount_ok & (F.size(unsupported) == 0), F.lit("verified"))
        .otherwise(F.lit("discrepancy"))
    )
    return (
        drafts.withColumn("id_ok", id_ok)
        .withColumn("amount_ok", amount_ok)
        .withColumn("unsupported", unsupported)
        .withColumn("verdict", verdict)
    )
