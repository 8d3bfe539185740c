"""String handling for lookup files and CSV exports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN = "Unknown"

# Strings treated as missing values in CSV files. Matching is case- and whitespace-sensitive.
MISSING_VALUE_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)


def name_or_unknown(column: str) -> Column:
    """Replace nulls and missing-value tokens with ``Unknown``."""
    tokens = ", ".join(f"'{token}'" for token in MISSING_VALUE_TOKENS)
    return F.expr(
        f"IF({column} IS NULL OR {column} IN ({tokens}), '{UNKNOWN}', {column})"
    )


def to_csv_line(columns: Sequence[str]) -> Column:
    """Serialize a row as a CSV record, quoting only fields with a comma, quote or line break. Nulls become empty.

    Spark's CSV writer also quotes a leading ``#`` and rewrites line breaks inside values, which would alter
    zone names.
    """
    fields = []
    for column in columns:
        value = f"coalesce(CAST(`{column.replace('`', '``')}` AS STRING), '')"
        quoted_value = f"""concat('"', replace({value}, '"', '""'), '"')"""
        fields.append(rf"""IF({value} RLIKE r'[,"\r\n]', {quoted_value}, {value})""")
    return F.expr(f"concat_ws(',', {', '.join(fields)})")
