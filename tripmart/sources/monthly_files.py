"""Readers for monthly trip files that tolerate schema drift between files."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructField, StructType, TimestampNTZType, TimestampType

from tripmart.session import run_concurrently
from tripmart.sources.files import join, literal
from tripmart.sources.schemas import RAW_TRIPS_SCHEMA, TRIP_SCHEMA
from tripmart.sources.scratch import create_local_table

MONTHLY_FILE_REGEX = re.compile(r".*(?P<month>\d{4}-\d{2})\.parquet")


def read_monthly_files(
    spark: SparkSession, paths: Sequence[str], *extra_exprs: str
) -> DataFrame:
    """Read Parquet files or folders as raw trips, with the file name in ``source_file``.

    Columns are matched by name, ignoring case and order, and cast to the declared types. Extra columns are
    never read and missing ones are null. A value that cannot be cast becomes null, so cleaning drops it.
    A filter on ``source_file`` prunes the other files from the plan. ``extra_exprs`` are added to the projection.
    """
    return _read_files(
        spark,
        [(str(path).rstrip("/").rsplit("/", 1)[-1], [str(path)]) for path in paths],
        extra_exprs,
    )


def stream_monthly_paths(reader: DataStreamReader, folder: str) -> DataFrame:
    """Stream the ``path`` of each monthly file, or part file, that arrives in a folder.

    Streaming the rows directly would require one schema for all files, so pass each batch to ``read_micro_batch``.
    """
    glob_pattern = join(literal(folder), "*[0-9][0-9][0-9][0-9]-[0-9][0-9].parquet")
    binary_reader = reader.schema(
        "path string, modificationTime timestamp, length long, content binary"
    )
    return binary_reader.load(glob_pattern, "binaryFile").select("path")


def read_micro_batch(paths_df: DataFrame) -> DataFrame:
    """Read the raw trips for one micro-batch of ``stream_monthly_paths``, using each file's own schema."""
    paths_by_file = defaultdict(list)
    for (path,) in paths_df.collect():
        paths_by_file[
            next(filter(MONTHLY_FILE_REGEX.fullmatch, reversed(path.split("/"))))
        ].append(path)
    return _read_files(paths_df.sparkSession, sorted(paths_by_file.items()), ())


def _read_files(
    spark: SparkSession,
    files: Sequence[tuple[str, list[str]]],
    extra_exprs: Sequence[str],
) -> DataFrame:
    def read_file(name: str, part_paths: list[str]) -> DataFrame:
        df = spark.read.schema(_read_known_schema(spark, part_paths[0])).parquet(
            *map(literal, part_paths)
        )
        return df.selectExpr(*_build_trip_cast_exprs(df), *extra_exprs).select(
            F.lit(name).alias("source_file"), "*"
        )

    dfs = run_concurrently(spark, [partial(read_file, *file) for file in files])
    return (
        reduce(DataFrame.union, dfs)
        if dfs
        else create_local_table(spark, [], RAW_TRIPS_SCHEMA)
    )


def _read_known_schema(spark: SparkSession, path: str) -> StructType:
    file_schema = spark.read.parquet(literal(path)).schema
    return StructType(
        [
            _as_timestamp_ntz(field)
            for field in file_schema
            if field.name.lower() in TRIP_SCHEMA.names
        ]
    )


def _build_trip_cast_exprs(df: DataFrame) -> list[str]:
    source_columns = {name.lower(): name for name in df.columns}
    return [
        f"try_cast({source_columns.get(field.name, 'NULL')} AS {field.dataType.simpleString()}) AS {field.name}"
        for field in TRIP_SCHEMA
    ]


def _as_timestamp_ntz(field: StructField) -> StructField:
    """Declare a timestamp field as TIMESTAMP_NTZ. Casting after the read would shift it by the session time zone."""
    return (
        StructField(field.name, TimestampNTZType())
        if field.dataType == TimestampType()
        else field
    )
