"""Value dates arrive as text in one of two layouts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
DAY_FIRST_DATE = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"


def parse_value_date(c: Column) -> Column:
    """The text read as yyyy-MM-dd or dd/MM/yyyy; null if it reads as neither
    (including impossible calendar dates)."""
    return F.coalesce(
        F.when(c.rlike(ISO_DATE), F.try_to_date(c, "yyyy-MM-dd")),
        F.when(c.rlike(DAY_FIRST_DATE), F.try_to_date(c, "dd/MM/yyyy")),
    )
