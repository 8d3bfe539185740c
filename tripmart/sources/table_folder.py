"""Parquet table writes that let an interrupted job be rerun safely.

The tables are plain folders that any tool can read::

    <root>/dim_time/part-*.parquet
    <root>/fact_trip/source_file=<name>/part-*.parquet

Concurrent writers to the same folder are not supported.
"""

from __future__ import annotations

import secrets
from collections.abc import Collection, Mapping
from dataclasses import dataclass
from functools import partial
from typing import Any, Self
from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from tripmart.session import run_concurrently
from tripmart.sources.files import Folder, join, literal
from tripmart.sources.journal import Journal
from tripmart.sources.schemas import BIGINT, TEXT, struct
from tripmart.sources.scratch import create_local_table

STAGING_FOLDER = "_staged"

FILE_METADATA_SCHEMA = struct(file_path=TEXT, file_size=BIGINT)

# Spark writes empty strings to this partition and reads them back as null.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Maximum concurrent partition writers per task. Beyond this, the task falls back to sorting its remaining rows.
MAX_OPEN_FILES = 16
MAX_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"

# Values of a table's first partition column, or None for the whole table.
Partitions = Collection[object] | None


@dataclass(frozen=True)
class Table:
    """A table's name, schema and partition columns."""

    name: str
    schema: StructType
    partition_by: tuple[str, ...] = ()

    def conform(self, df: DataFrame) -> DataFrame:
        """Project ``df`` to the table schema, applying its column order, types and comments."""
        if not any(field.metadata for field in self.schema):
            return df.to(self.schema)
        # Column comments set by ``to`` are lost during plan optimization.
        cast_columns = (
            (df[field.name].cast(field.dataType), field) for field in self.schema
        )
        return df.select(
            *(
                column.alias(field.name, metadata=field.metadata)
                for column, field in cast_columns
            )
        )

    def partitions_of(self, df: DataFrame) -> list[Any]:
        """Return the distinct values of the first partition column in ``df``."""
        return [
            value for (value,) in df.select(self.partition_by[0]).distinct().collect()
        ]


class TableFolder:
    """The tables under one root folder, and the journal of the job that maintains them."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = Folder(spark, root)
        self.journal = Journal(spark, root)

    def read(
        self, table: Table, partitions: Partitions = None, with_file: bool = False
    ) -> DataFrame:
        """Read a table, or only the given partitions without listing other files. A missing table reads as empty.

        ``with_file`` adds each row's ``file_path`` and ``file_size``.
        """
        metadata_schema = FILE_METADATA_SCHEMA if with_file else struct()
        if partitions is None:
            folders = [table.name] if self.root.has(table.name) else []
        else:
            folders = self._partition_folders(table, partitions)
        if not folders:
            return create_local_table(
                self.spark, [], struct(*table.schema, *metadata_schema)
            )
        reader = self.spark.read.schema(table.schema).option(
            "basePath", self.root / table.name
        )
        df = reader.parquet(*(literal(self.root / folder) for folder in folders))
        df = df.selectExpr(
            *table.schema.names,
            *(f"_metadata.{name}" for name in metadata_schema.names),
        )
        if string_columns := [
            column
            for column in table.partition_by
            if table.schema[column].dataType == TEXT
        ]:
            df = df.fillna("", string_columns)
        return df

    def append(self, table: Table, df: DataFrame) -> None:
        """Append rows to a table. Unlike the other writes, this is not idempotent."""
        # With the default attempt id, Hadoop would also commit files left behind by a crashed append.
        writer = self._writer(table, df).option(
            "mapreduce.job.application.attempt.id", secrets.randbits(31)
        )
        writer.parquet(self.root / table.name, mode="append")

    def put(self, table: Table, df: DataFrame) -> None:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite)."""
        self._overwrite(table, df, "dynamic")

    def replace(
        self, table: Table, df: DataFrame, partitions: Partitions = None
    ) -> None:
        """Overwrite the whole table or the given partitions, truncating any of those that receive no rows."""
        if partitions is None:
            self._overwrite(table, df, "static")
            return
        old_files = {
            folder: self.root.any_name(folder)
            for folder in self._partition_folders(table, partitions)
        }
        self.put(table, df)
        # File names are unique to each write, so a partition that still has an old file received no rows.
        for folder, old_file in old_files.items():
            if old_file and self.root.has(join(folder, old_file)):
                empty_df = create_local_table(self.spark, [], table.schema).drop(
                    *table.partition_by
                )
                empty_df.write.parquet(self.root / folder, mode="overwrite")

    def rewrite(
        self,
        changes: Mapping[Table, DataFrame],
        partitions: Partitions = None,
        **metadata: Any,
    ) -> None:
        """Like ``replace``, for data derived from the tables being overwritten.

        A direct overwrite would delete the input too early, so the new data is staged first. Writing ``metadata``
        to the journal commits the change: if the job stops while copying the data into place, ``resume`` finishes it.
        """
        run_concurrently(
            self.spark,
            [partial(self._stage, table, df) for table, df in changes.items()],
        )
        tables = {table.name: table.partition_by for table in changes}
        partition_values = None if partitions is None else sorted(map(str, partitions))
        self.journal.update(
            **metadata, staged={"tables": tables, "partitions": partition_values}
        )
        self.resume()

    def resume(self) -> Self:
        """Complete any committed ``rewrite``. Jobs that rewrite tables must call this before reading them."""
        if staged := self.journal.notes.get("staged"):
            copy_tasks = [
                partial(self._unstage, *table, staged["partitions"])
                for table in staged["tables"].items()
            ]
            run_concurrently(self.spark, copy_tasks)
            self.journal.update(staged=None)
        return self

    def _stage(self, table: Table, df: DataFrame) -> None:
        # Rebalancing coalesces a small partition into one file and splits a large one across tasks.
        balanced_df = (
            df.hint("rebalance", *table.partition_by) if table.partition_by else df
        )
        table.conform(balanced_df).write.parquet(
            self.root / join(STAGING_FOLDER, table.name), mode="overwrite"
        )

    def _unstage(
        self, name: str, partition_by: list[str], partitions: Partitions
    ) -> None:
        df = self.spark.read.parquet(literal(self.root / join(STAGING_FOLDER, name)))
        self.replace(
            Table(name, df.schema, tuple(partition_by)),
            df,
            partitions if partition_by else None,
        )

    def _overwrite(self, table: Table, df: DataFrame, overwrite_mode: str) -> None:
        writer = self._writer(table, df).option(
            "partitionOverwriteMode", overwrite_mode
        )
        writer.parquet(self.root / table.name, mode="overwrite")

    @staticmethod
    def _writer(table: Table, df: DataFrame) -> DataFrameWriter:
        """Build a writer, enabling concurrent partition writers unless the session already configures them.

        By default, a task buffers all its rows uncompressed to sort them by partition before writing.
        """
        if (
            table.partition_by
            and df.sparkSession.conf.get(MAX_OPEN_FILES_SETTING, None) is None
        ):
            df.sparkSession.conf.set(MAX_OPEN_FILES_SETTING, MAX_OPEN_FILES)
        writer = table.conform(df).write
        return writer.partitionBy(*table.partition_by) if table.partition_by else writer

    def _partition_folders(
        self, table: Table, partitions: Collection[object]
    ) -> list[str]:
        folder_names = {
            f"{table.partition_by[0]}={str(value) or NULL_PARTITION}"
            for value in partitions
        }
        return [
            join(table.name, name)
            for name in self.root.names(table.name)
            if unquote(name) in folder_names
        ]
