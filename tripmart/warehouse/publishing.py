"""Register the warehouse tables in the Spark catalog so they can be queried without their paths or this library."""

from __future__ import annotations

import logging
import uuid
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tripmart.session import run_concurrently
from tripmart.sources.files import join, literal
from tripmart.sources.inputs import Inputs
from tripmart.sources.schemas import BIGINT, TEXT, struct
from tripmart.sources.scratch import create_local_table
from tripmart.sources.table_folder import Table
from tripmart.warehouse.load import open_or_build
from tripmart.warehouse.tables import STAR_TABLES, Warehouse, star_columns

log = logging.getLogger(__name__)

DESCRIPTION_SCHEMA = struct(
    table_name=TEXT,
    column_name=TEXT,
    data_type=TEXT,
    column_comment=TEXT,
    row_count=BIGINT,
)


def publish_warehouse_catalog(
    spark: SparkSession,
    source: str | Inputs,
    output_dir: str | None = None,
    database: str = "default",
) -> DataFrame:
    """Register the six star schema tables in the catalog and return their metadata as read from a separate session.

    Each table is published as a permanent view over its folder, with column comments. Sessions cache file listings for
    catalog tables but not for views, so later loads are visible without a refresh. Existing catalog entries are
    replaced; a managed table is renamed to preserve its data.
    """
    warehouse = open_or_build(spark, source, output_dir)
    # Use new sessions so that temporary views cannot shadow catalog entries of the same name.
    publisher_session = spark.newSession()
    reader_session = spark.newSession()
    publisher_session.sql("CREATE DATABASE IF NOT EXISTS IDENTIFIER(?)", [database])
    for session in publisher_session, reader_session:
        session.catalog.setCurrentDatabase(database)
    for table in STAR_TABLES.values():
        _publish_view(publisher_session, warehouse, table)
    descriptions = run_concurrently(
        spark, [partial(_describe_table, reader_session, name) for name in STAR_TABLES]
    )
    return create_local_table(
        spark, [row for rows in descriptions for row in rows], DESCRIPTION_SCHEMA
    )


def _publish_view(spark: SparkSession, warehouse: Warehouse, table: Table) -> None:
    existing_type = (
        spark.catalog.getTable(table.name).tableType
        if spark.catalog.tableExists(table.name)
        else None
    )
    if existing_type == "MANAGED":
        backup_name = f"{table.name}_replaced_{uuid.uuid4().hex[:8]}"
        spark.sql(f"ALTER TABLE {table.name} RENAME TO {backup_name}")
        log.warning(
            "The earlier table %s owns its data, and is kept as %s",
            table.name,
            backup_name,
        )
    elif existing_type == "EXTERNAL":
        spark.sql(f"DROP TABLE {table.name}")
    columns = star_columns(table)
    column_ddl = ", ".join(
        f"{name} COMMENT {table.schema[name].metadata['comment']!r}" for name in columns
    )
    path = literal(join(warehouse.root.uri, table.name)).replace("`", "``")
    spark.sql(
        f"CREATE OR REPLACE VIEW {table.name} ({column_ddl}) AS SELECT {', '.join(columns)} FROM parquet.`{path}`"
    )


def _describe_table(spark: SparkSession, name: str) -> list[tuple]:
    row_count = spark.table(name).count()
    columns = spark.catalog.listColumns(name)
    return [
        (name, column.name, column.dataType, column.description, row_count)
        for column in columns
    ]
