"""Headed CSV transaction files, the format monitoring runs start from.

Types are inferred (any extra columns pass through), text tokens that
spreadsheet and pandas users mean as "missing" are mapped to null after the
scan, and every row gets `row_ord`, a sortable text (file, place in it, row) that
follows the files and the order of rows inside each file, so "first" and
chart positions stay meaningful after a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

# Text cells read as missing, as in pandas' default CSV parsing.
MISSING_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)


def read_transactions_csv(
    spark: SparkSession, path: str, schema: StructType | None = None, order_col: str = "row_ord", as_text: bool = False,
    missing: tuple[str, ...] = MISSING_TOKENS,
) -> DataFrame:
    """Read headed CSV files (UTF-8, '"' quotes) into a DataFrame with a
    row-order column.  A missing path fails the read.  missing: the texts that
    become null, besides empty cells.

    as_text: keep every cell as the text it is, line breaks in quotes
    included; only empty cells are null.  Such files are read whole, one task
    for each, so a large feed should come in several."""
    reader = spark.read.option("header", "true").option("escape", '"').option("multiLine", str(as_text).lower())
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", str(not as_text).lower())
    df = reader.csv(path)
    string_cols = {f.name for f in df.schema.fields if isinstance(f.dataType, StringType) and missing and not as_text}
    cleaned = df.select(
        *[
            F.when(F.col(c).isin(*missing), F.lit(None)).otherwise(F.col(c)).alias(c) if c in string_cols else F.col(c)
            for c in df.columns
        ],
        # Spark packs parts of files into partitions by size, so ids alone
        # follow the rows only within one part of a file.
        F.concat_ws(
            "\n",
            "_metadata.file_path",
            F.format_string("%019d", "_metadata.file_block_start"),
            F.format_string("%019d", F.monotonically_increasing_id()),
        ).alias(order_col),
    )
    return cleaned
