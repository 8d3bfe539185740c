"""CSV reader for the zone lookup and CSV writers for results."""

from __future__ import annotations

import csv
import io

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from tripmart.functions.text import to_csv_line
from tripmart.sources.files import Folder, join, literal
from tripmart.sources.schemas import ZONE_LOOKUP_SCHEMA

LINE_END = "\r\n"

# Single-file output is concatenated on the driver, so it must stay small.
MAX_SINGLE_FILE_ROWS = 100_000

ZONE_HEADER_ALIASES = {"zone": "zone_name"}


def read_zone_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the zone lookup CSV, preserving line breaks and leading and trailing whitespace in values.

    The three schema columns are located by header name; other columns are ignored.
    """
    first_line = spark.read.text(literal(path), lineSep="\n").first()
    header = first_line.value.lstrip("\ufeff") if first_line else ""
    column_names = [name.strip().lower() for name in next(csv.reader([header]), [])]
    column_names = [ZONE_HEADER_ALIASES.get(name, name) for name in column_names]
    missing_columns = [
        name for name in ZONE_LOOKUP_SCHEMA.names if name not in column_names
    ]
    if missing_columns:
        raise ValueError(f"The header of {path} lacks {', '.join(missing_columns)}")
    schema = StructType(
        [
            (
                ZONE_LOOKUP_SCHEMA[name]
                if name in ZONE_LOOKUP_SCHEMA.names
                else StructField(f"ignored_{index}", StringType())
            )
            for index, name in enumerate(column_names)
        ]
    )
    line_end = "\r\n" if header.endswith("\r") else "\n"
    return _read_csv(spark, path, schema, line_end).select(*ZONE_LOOKUP_SCHEMA.names)


def write_csv_file(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write a DataFrame as a single UTF-8 CSV file with a header, preserving row order, and return the written rows.

    Spark formats the rows in parallel. The part files are numbered in row order and concatenated as raw bytes.
    The file is published atomically.
    """
    target = Folder(df.sparkSession, folder)
    header = io.StringIO()
    csv.writer(header, lineterminator=LINE_END).writerow(df.columns)
    with target.staging() as staging:
        parts_dir = Folder(df.sparkSession, staging / "parts")
        df.select(to_csv_line(df.columns)).write.text(
            parts_dir.path, compression="none", lineSep=LINE_END
        )
        staging.write_text(
            name,
            header.getvalue(),
            followed_by=[parts_dir / part for part in parts_dir.names()],
        )
        staging.publish(name, target)
    return _read_csv(df.sparkSession, target / name, df.schema, LINE_END)


def write_csv_result(df: DataFrame, folder: str, name: str) -> None:
    """Write a DataFrame to ``<name>.csv`` or, if it is too large for one file, to a new folder of part files."""
    if df.limit(MAX_SINGLE_FILE_ROWS + 1).count() <= MAX_SINGLE_FILE_ROWS:
        write_csv_file(df, folder, f"{name}.csv")
    else:
        writer = df.write.options(
            ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False, emptyValue=""
        )
        writer.csv(join(folder, name), header=True, escape='"', lineSep=LINE_END)


def _read_csv(
    spark: SparkSession, path: str, schema: StructType, line_end: str
) -> DataFrame:
    # Set lineSep explicitly: with auto-detection, the parser also normalizes line breaks inside quoted values.
    return spark.read.csv(
        literal(path),
        schema,
        header=True,
        multiLine=True,
        escape='"',
        lineSep=line_end,
        mode="FAILFAST",
    )
