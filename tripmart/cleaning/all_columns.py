"""Clean trip files with arbitrary schemas, passing through the columns that the cleaning rules do not use."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, TimestampType

from tripmart.cleaning.clean_files import log_dropped_rows
from tripmart.cleaning.rules import DROPOFF_COLUMN, PICKUP_COLUMN, clean_trips
from tripmart.functions.wall_clock import EPOCH
from tripmart.period import Period
from tripmart.session import run_concurrently
from tripmart.sources.files import join, literal
from tripmart.sources.inputs import Inputs
from tripmart.sources.schemas import DOUBLE, MESSAGE_SCHEMA, TEXT, TRIP_SCHEMA, struct
from tripmart.sources.scratch import resolve_output_folder, write_table

RULE_COLUMNS = (
    PICKUP_COLUMN,
    DROPOFF_COLUMN,
    "pulocationid",
    "dolocationid",
    "passenger_count",
    "trip_distance",
)
AMOUNT_COLUMNS = ("fare_amount", "tip_amount", "total_amount")

OVERVIEW_SCHEMA = struct(
    *struct(input_name=TEXT, source_file=TEXT),
    *(
        MESSAGE_SCHEMA[name]
        for name in ("message_id", "trip_ref", "revision", "received_at")
    ),
    *TRIP_SCHEMA,
    remark=TEXT,
    trip_duration=DOUBLE,
)


def clean_keeping_all_columns(
    spark: SparkSession,
    source: str | Inputs,
    output_dir: str | None = None,
    paths: Sequence[str] = (),
) -> DataFrame:
    """Clean Parquet trip files of any schema, writing each to ``<output_dir>/clean_all_columns/<name>`` with all columns.

    ``paths`` defaults to the raw trips and the meter feed in the input folder. A rerun overwrites previous output,
    and row counts before and after cleaning are logged. Returns the union of the written rows, conformed to
    ``OVERVIEW_SCHEMA``, with the file name in ``input_name``.
    """
    inputs = Inputs.of(spark, source)
    if not paths:
        inputs.require("raw_trips", every_month=False)
        paths = inputs.paths("raw_trips") + (
            [] if inputs.missing("trip_feed") else inputs.paths("trip_feed")
        )
    names = [
        str(path).rstrip("/").rsplit("/", 1)[-1].removesuffix(".parquet")
        for path in paths
    ]
    if len(set(names) - {"", ".", ".."}) < len(names):
        raise ValueError(f"Every file needs a name of its own, got {names}")
    output_path = join(resolve_output_folder(spark, output_dir), "clean_all_columns")

    def clean_file(name: str, path: str) -> tuple[DataFrame, int, int]:
        raw_df = spark.read.parquet(literal(path))
        written_df = write_table(
            clean_preserving_columns(raw_df, inputs.period), join(output_path, name)
        )
        conformed_df = written_df.select(
            F.lit(name),
            *(
                _cast_to_declared_type(written_df, field)
                for field in OVERVIEW_SCHEMA.fields[1:]
            ),
        )
        return (
            conformed_df.toDF(*OVERVIEW_SCHEMA.names),
            raw_df.count(),
            written_df.count(),
        )

    clean_dfs, rows_before, rows_after = zip(
        *run_concurrently(
            spark, [partial(clean_file, *file) for file in zip(names, paths)]
        )
    )
    for entry in *zip(names, rows_before, rows_after), (
        "all files",
        sum(rows_before),
        sum(rows_after),
    ):
        log_dropped_rows(*entry)
    return reduce(DataFrame.union, clean_dfs)


def clean_preserving_columns(raw_df: DataFrame, period: Period) -> DataFrame:
    """Return the valid rows with their original column names, order and types, followed by ``trip_duration``.

    Values are unchanged, except that missing tips are filled with 0. An existing ``trip_duration`` column is
    replaced by the computed one.
    """
    typed_df = raw_df.select(
        F.struct("*").alias("row"),
        *(
            _cast_to_declared_type(raw_df, TRIP_SCHEMA[name])
            for name in RULE_COLUMNS + AMOUNT_COLUMNS
        ),
    )

    def restore_column(field: StructField) -> Column:
        value = F.col("row")[field.name]
        if field.name.lower() == "tip_amount":
            is_filled = ~value.try_cast("double").eqNullSafe(F.col("tip_amount"))
            value = F.when(is_filled, F.lit(0).cast(field.dataType)).otherwise(value)
        return value.alias(field.name, metadata=field.metadata)

    original_cols = [
        restore_column(field)
        for field in raw_df.schema
        if field.name.lower() != "trip_duration"
    ]
    return clean_trips(typed_df, period).select(*original_cols, "trip_duration")


def _cast_to_declared_type(df: DataFrame, declared_field: StructField) -> Column:
    """Cast a column, matched case-insensitively, to its declared type. Missing columns and failed casts yield null.

    Timestamps keep their stored wall-clock value regardless of the session time zone.
    """
    source_field = next(
        (field for field in df.schema if field.name.lower() == declared_field.name),
        None,
    )
    value = F.col(source_field.name) if source_field else F.lit(None)
    if source_field and source_field.dataType == TimestampType():
        value = F.expr(
            f"{EPOCH} + make_dt_interval(0, 0, 0, unix_micros({source_field.name}) / 1000000BD)"
        )
    return value.try_cast(declared_field.dataType).alias(declared_field.name)
