"""Helpers for reading and filtering the corpus tables."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.operators.sizing import broadcast_if_small
from tripmart.sources.files import join, literal


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(literal(join(folder, f"{name}.parquet")))


def select_document_texts(documents: DataFrame, *extra_exprs: str) -> DataFrame:
    """Select ``doc_id``, ``text`` and ``extra_exprs``. Null text becomes empty and invalid UTF-8 is replaced."""
    return documents.selectExpr(
        "bigint(doc_id) AS doc_id",
        "make_valid_utf8(coalesce(text, '')) AS text",
        *extra_exprs,
    )


def anti_join(df: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Return rows with no match in the materialized ``lookup_df``, using a null-safe join on all its columns."""
    return _null_safe_join(df, lookup_df, "left_anti")


def semi_join(df: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Return rows with a match in the materialized ``lookup_df``, using a null-safe join on all its columns."""
    return _null_safe_join(df, lookup_df, "left_semi")


def create_literal_table(
    spark: SparkSession, rows: Iterable[Mapping[str, object]], schema: str
) -> DataFrame:
    """Create a small DataFrame whose rows are embedded in the query plan as a literal."""
    return spark.range(1, numPartitions=1).select(
        F.inline(F.from_json(F.lit(json.dumps(list(rows))), f"array<struct<{schema}>>"))
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _null_safe_join(df: DataFrame, lookup_df: DataFrame, how: str) -> DataFrame:
    return df.join(
        broadcast_if_small(lookup_df),
        [df[name].eqNullSafe(lookup_df[name]) for name in lookup_df.columns],
        how,
    )
