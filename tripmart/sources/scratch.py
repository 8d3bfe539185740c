"""Working space in the shared folder that ``spark.checkpoint.dir`` names.

What is written there outlives any executor.
"""

from __future__ import annotations

import logging
import tempfile
import uuid
from collections.abc import Iterable, Sequence
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tripmart.sources.files import Folder, join, literal

log = logging.getLogger(__name__)

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return a folder accessible to all executors. The setting is optional only in local mode."""
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return join(checkpoint_dir, "tripmart")
    master = spark.sparkContext.master
    if master != "local" and not master.startswith("local["):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    return _local_session_folder()


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if given, otherwise a new path under the shared folder."""
    if output_dir:
        return str(output_dir)
    folder = join(get_shared_folder(spark), f"output-{uuid.uuid4().hex}")
    log.info("No output folder was given; writing to %s", folder)
    return folder


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path for an intermediate result. It is deleted when the application exits."""
    return _scratch_folder(spark, get_shared_folder(spark)) / uuid.uuid4().hex


def write_table(rows: DataFrame, path: str, **options: object) -> DataFrame:
    """Write rows as Parquet, overwriting any existing table, and return a DataFrame that reads them back."""
    rows.write.options(**options).parquet(path, mode="overwrite")
    return rows.sparkSession.read.schema(rows.schema).parquet(literal(path))


def materialize(rows: DataFrame, **options: object) -> DataFrame:
    """Write a DataFrame to scratch storage to truncate its lineage. ``options`` are passed to the Parquet writer.

    Unlike a checkpoint, a written table has size statistics, which Spark uses to decide on a broadcast join.
    """
    return write_table(rows, new_scratch_path(rows.sparkSession), **options)


def materialize_with_metrics(
    rows: DataFrame, *aggregates: str
) -> tuple[DataFrame, list]:
    """Like ``materialize``, but also return the values of SQL aggregates observed during the write."""
    observation = Observation()
    metrics = {
        f"measure_{index}": F.expr(aggregate)
        for index, aggregate in enumerate(aggregates)
    }
    materialized_df = materialize(
        rows.observe(
            observation, *(column.alias(name) for name, column in metrics.items())
        )
    )
    return materialized_df, [observation.get[name] for name in metrics]


def create_local_table(
    spark: SparkSession, rows: Iterable[Sequence[object]], schema: StructType
) -> DataFrame:
    """Create a small DataFrame via Arrow, which avoids Python workers and gives Spark size statistics."""
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


@cache
def _local_session_folder() -> str:
    return tempfile.mkdtemp(prefix="tripmart-")


@cache
def _scratch_folder(spark: SparkSession, parent: str) -> Folder:
    return Folder(spark, parent).temporary()
