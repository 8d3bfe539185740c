"""Definitions of the six star schema tables and the warehouse folder that stores them."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from datetime import date
from functools import reduce
from typing import Any, Self
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, StructField

from tripmart.period import Period
from tripmart.sources.files import Folder, join
from tripmart.sources.inputs import Inputs, MissingInputsError
from tripmart.sources.journal import JOURNAL_FOLDER
from tripmart.sources.schemas import (
    BIGINT,
    BOOLEAN,
    CLEAN_TRIPS_SCHEMA,
    DATE,
    SMALLINT,
    TEXT,
    DECIMAL_TOTAL,
    TRIP_FEED_SCHEMA,
    TIMESTAMP_NTZ,
    struct,
)
from tripmart.sources.table_folder import STAGING_FOLDER, Partitions, Table, TableFolder

WAREHOUSE_FOLDER = "warehouse"
ARCHIVE_FOLDER = "archive"


def _column(
    name: str, data_type: DataType, comment: str, bookkeeping: bool = False
) -> StructField:
    """Build a field with a column comment. Bookkeeping columns are stored for internal use but not exposed to SQL."""
    return StructField(
        name, data_type, metadata={"comment": comment, "bookkeeping": bookkeeping}
    )


DIM_TIME = Table(
    "dim_time",
    struct(
        _column("time_id", BIGINT, "Key: one per pickup date and hour"),
        _column("pickup_date", DATE, "Wall-clock date of the pickup"),
        _column("year", SMALLINT, "Calendar year"),
        _column("quarter", SMALLINT, "Quarter of the year, 1 to 4"),
        _column("month", SMALLINT, "Month of the year, 1 to 12"),
        _column("day", SMALLINT, "Day of the month"),
        _column("hour", SMALLINT, "Wall-clock hour of the pickup, 0 to 23"),
        _column("day_of_week", SMALLINT, "1 for Monday to 7 for Sunday"),
        _column("is_weekend", BOOLEAN, "True on Saturday and Sunday"),
        _column(
            "first_file", TEXT, "Monthly file that brought this hour", bookkeeping=True
        ),
    ),
)

_LOCATION_SCHEMA = struct(
    _column("location_id", BIGINT, "Key: the zone's id in the lookup"),
    _column("zone", TEXT, "Name of the zone, or Unknown"),
    _column("borough", TEXT, "Borough of the zone, or Unknown"),
    _column("city", TEXT, "Top of the location hierarchy"),
    _column(
        "valid_from", TIMESTAMP_NTZ, "Start of the revision in force", bookkeeping=True
    ),
    _column(
        "revision_id",
        BIGINT,
        "Revision in force; null for the lookup's own",
        bookkeeping=True,
    ),
)

DIM_PICKUP_LOCATION = Table("dim_pickup_location", _LOCATION_SCHEMA)

DIM_DROPOFF_LOCATION = Table("dim_dropoff_location", _LOCATION_SCHEMA)

DIM_PAYMENT = Table(
    "dim_payment",
    struct(
        _column("payment_id", BIGINT, "Key: the payment code that meters report"),
        _column("payment_type", TEXT, "Label of the code"),
        _column("payment_category", TEXT, "Group of labels"),
    ),
)

DIM_SERVICE = Table(
    "dim_service",
    struct(
        _column("service_id", BIGINT, "Key: equal to vendor_id"),
        _column("vendor_id", BIGINT, "The vendor code that meters report"),
        _column("vendor_name", TEXT, "Maker of the meter"),
        _column("service_type", TEXT, "Kind of taxi service"),
    ),
)

FACT_TRIP = Table(
    "fact_trip",
    struct(
        _column(
            "trip_id",
            BIGINT,
            "Key: trips have no id of their own, so the load numbers them",
        ),
        _column("time_id", BIGINT, "Pickup hour in dim_time"),
        _column("pickup_location_id", BIGINT, "Zone in dim_pickup_location"),
        _column("dropoff_location_id", BIGINT, "Zone in dim_dropoff_location"),
        _column("payment_id", BIGINT, "Code in dim_payment"),
        _column("service_id", BIGINT, "Vendor in dim_service"),
        _column("fare_amount", DecimalType(10, 2), "Metered fare"),
        _column("tip_amount", DecimalType(10, 2), "Tip; 0 if none was recorded"),
        _column("total_amount", DecimalType(10, 2), "Amount paid"),
        _column("trip_distance", DecimalType(10, 2), "Miles"),
        _column("passenger_count", SMALLINT, "Riders"),
        _column("trip_duration", DecimalType(8, 2), "Minutes"),
        _column(
            "pickup_date",
            DATE,
            "As in dim_time; lets a date filter skip row groups",
            bookkeeping=True,
        ),
        _column(
            "hour",
            SMALLINT,
            "As in dim_time; spares the reports a join",
            bookkeeping=True,
        ),
        _column("pickup_at", TIMESTAMP_NTZ, "Exact pickup time", bookkeeping=True),
        _column("dropoff_at", TIMESTAMP_NTZ, "Exact drop-off time", bookkeeping=True),
        _column(
            "source_file", TEXT, "Monthly file that held the trip", bookkeeping=True
        ),
        _column(
            "segment",
            TEXT,
            "Folder: the file's name, a compacted month or a block of the feed",
            bookkeeping=True,
        ),
    ),
    partition_by=("segment",),
)

# Sentinel source_file for facts from the meter feed. The slash prevents collisions with real file names.
FEED_SOURCE = "meter/feed"

REJECTED_TRIPS = Table(
    "rejected_trips",
    struct(
        *CLEAN_TRIPS_SCHEMA,
        _column("reason", TEXT, "First warehouse rule that the trip breaks"),
    ),
    partition_by=("source_file",),
)

REJECTED_REVISIONS = Table(
    "rejected_zone_revisions", struct(*_LOCATION_SCHEMA, reason=TEXT)
)

METRICS_BEFORE_REISSUE = Table(
    "figures_before_reissue",
    struct(source_file=TEXT, month=SMALLINT, trips=BIGINT, revenue=DECIMAL_TOTAL),
)

# Snapshot of the lookup codes at the time each file's trips were last validated.
CODES_AT_LOAD = Table(
    "codes_at_load",
    struct(rule=TEXT, code=BIGINT, source_file=TEXT),
    partition_by=("source_file",),
)

# The latest message for each trip in the feed, whether or not the trip is in the fact table.
FEED_TRIPS = Table(
    "feed_trips",
    struct(*TRIP_FEED_SCHEMA, trip_id=BIGINT, segment=TEXT),
    partition_by=("segment",),
)

REJECTED_FEED_TRIPS = Table(
    "rejected_feed_trips",
    struct(*TRIP_FEED_SCHEMA, reason=TEXT, segment=TEXT),
    ("segment",),
)

# Tables that maintenance jobs store alongside the star schema. A full load invalidates them.
AUXILIARY_TABLES = (
    REJECTED_REVISIONS,
    METRICS_BEFORE_REISSUE,
    CODES_AT_LOAD,
    FEED_TRIPS,
    REJECTED_FEED_TRIPS,
)

ARCHIVED_FACTS = Table(
    FACT_TRIP.name, struct(*FACT_TRIP.schema[:-1], move=BIGINT), partition_by=("move",)
)

ARCHIVED_HOURS = Table(
    DIM_TIME.name, struct(*DIM_TIME.schema, move=BIGINT), partition_by=("move",)
)

STAR_TABLES = {
    table.name: table
    for table in (
        DIM_PAYMENT,
        DIM_SERVICE,
        DIM_PICKUP_LOCATION,
        DIM_DROPOFF_LOCATION,
        DIM_TIME,
        FACT_TRIP,
    )
}


def star_columns(table: Table) -> list[str]:
    """Return the names of the columns exposed to SQL, which excludes bookkeeping columns."""
    return [
        field.name for field in table.schema if not field.metadata.get("bookkeeping")
    ]


class UnfinishedLoadError(RuntimeError):
    """Raised when a job is still writing to the warehouse, or was interrupted and must be rerun."""


class Warehouse(TableFolder):
    """The star schema stored under ``<output_dir>/warehouse``.

    Its journal tracks the pickup period, the highest trip id assigned, and a ledger of the loaded files.
    """

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        super().__init__(spark, join(output_dir, WAREHOUSE_FOLDER))
        self._output_dir = output_dir

    @staticmethod
    def exists(spark: SparkSession, source: str | Inputs) -> bool:
        """Return whether ``source`` is a folder that contains a warehouse, even a partially written one."""
        return not isinstance(source, Inputs) and Folder(spark, source).has(
            join(WAREHOUSE_FOLDER, JOURNAL_FOLDER)
        )

    @classmethod
    def open(cls, spark: SparkSession, output_dir: str) -> Warehouse:
        """Open a warehouse for reading. Raises an error if it is missing or partially written."""
        warehouse = cls(spark, output_dir)
        if not warehouse.journal.version:
            raise MissingInputsError([warehouse.root.path])
        has_pending_writes = any(map(warehouse.journal.notes.get, ["staged", "swap"]))
        if not warehouse.is_loaded or warehouse.unfinished_files or has_pending_writes:
            raise UnfinishedLoadError(
                f"The last job that wrote to {warehouse.root.path} has not finished"
            )
        return warehouse

    @property
    def is_loaded(self) -> bool:
        return "period" in self.journal.notes

    @property
    def period(self) -> Period:
        """The range of pickup dates that loads accept."""
        return Period.parse(self.journal.notes["period"])

    @property
    def live_period(self) -> Period:
        """The pickup period, excluding archived days."""
        first_day = date.fromisoformat(
            self.journal.notes.get("live_from") or str(date.min)
        )
        return Period(
            min(max(first_day, self.period.start), self.period.last_day),
            self.period.end,
        )

    @property
    def ledger(self) -> dict[str, dict[str, int]]:
        """Row counts per loaded file: ``facts`` loaded and cleaned trips ``rejected``."""
        return self.journal.notes.get("files", {})

    @property
    def editions(self) -> dict[str, int]:
        """The version number of each loaded file, which changes whenever its facts change."""
        return self.journal.notes.get("editions", {})

    @property
    def unfinished_files(self) -> list[str]:
        """The files whose load has started but not completed."""
        return self.journal.notes.get("unfinished", [])

    @property
    def reissued_files(self) -> dict[str, str]:
        """The files replaced by a reissue, each mapped to the fingerprint of its loaded version."""
        return self.journal.notes.get("reissued_files", {})

    @property
    def compacted(self) -> dict[str, bool]:
        """The compacted segments (a month of facts from multiple files), each mapped to whether it is still sorted."""
        return self.journal.notes.get("compacted", {})

    @property
    def moves(self) -> list[int]:
        """The archive partitions whose rows have been removed from the live tables."""
        return self.journal.notes.get("moves", [])

    @property
    def archive(self) -> TableFolder:
        return TableFolder(self.spark, join(self._output_dir, ARCHIVE_FOLDER))

    @property
    def staged_segments(self) -> Folder:
        """The staging folder for new segments to be published by ``swap_segments``."""
        return Folder(self.spark, self.root / join(STAGING_FOLDER, "segments"))

    @property
    def last_trip_id(self) -> int:
        return self.journal.notes.get("last_trip_id", 0)

    @property
    def fact_count(self) -> int:
        return sum(entry["facts"] for entry in self.ledger.values())

    def table(self, name: str) -> DataFrame:
        """Read a star schema table by name, without its bookkeeping columns."""
        return self.read(STAR_TABLES[name]).selectExpr(*star_columns(STAR_TABLES[name]))

    def archived(self, table: Table) -> DataFrame:
        """Read ``ARCHIVED_FACTS`` or ``ARCHIVED_HOURS`` from the archive."""
        return self.archive.read(table, self.moves).drop("move")

    def all_hours(self) -> DataFrame:
        """Return all rows of the time dimension, both live and archived."""
        live_df = self.read(DIM_TIME)
        return (
            live_df.union(self.archived(ARCHIVED_HOURS)).distinct()
            if self.moves
            else live_df
        )

    def facts_of(self, file_names: Collection[str] | None = None) -> DataFrame:
        """Return the facts from the given monthly files (all by default), including compacted and archived rows."""
        facts_df = self.read(
            FACT_TRIP, None if file_names is None else [*file_names, *self.compacted]
        ).drop("segment")
        facts_df = (
            facts_df.union(self.archived(ARCHIVED_FACTS)) if self.moves else facts_df
        )
        source_file = F.col("source_file")
        return facts_df.where(
            source_file != FEED_SOURCE
            if file_names is None
            else source_file.isin(list(file_names))
        )

    def remove_facts(
        self,
        condition: Column,
        segments: Partitions = None,
        along_with: Mapping[Table, DataFrame] | None = None,
        **metadata: Any,
    ) -> None:
        """Delete the facts matching ``condition`` from ``segments``, in the same ``rewrite`` as ``along_with``."""
        affected_segments = FACT_TRIP.partitions_of(
            self.read(FACT_TRIP, segments).where(condition)
        )
        changes = {
            FACT_TRIP: self.read(FACT_TRIP, affected_segments).where(~condition),
            **(along_with or {}),
        }
        sort_status = {
            segment: is_sorted and segment not in affected_segments
            for segment, is_sorted in self.compacted.items()
        }
        self.rewrite(changes, affected_segments, compacted=sort_status, **metadata)

    def swap_segments(
        self, old_segments: Collection[str], new_segments: Collection[str]
    ) -> None:
        """Replace old segments with staged, compacted ones. Files are moved, not rewritten, preserving their layout."""
        remaining = {
            segment: is_sorted
            for segment, is_sorted in self.compacted.items()
            if segment not in old_segments
        }
        self.journal.update(
            swap={"old": old_segments, "new": new_segments},
            compacted=remaining | dict.fromkeys(new_segments, True),
        )
        self.resume()

    def resume(self) -> Self:
        if swap := self.journal.notes.get("swap"):
            for name in self.staged_segments.names():
                if unquote(name).removeprefix("segment=") in swap["new"]:
                    self.staged_segments.publish(
                        name, Folder(self.spark, self.root / FACT_TRIP.name)
                    )
            self.replace(FACT_TRIP, self.read(FACT_TRIP, []), swap["old"])
            self.journal.update(swap=None)
        return super().resume()

    def row_counts(self) -> DataFrame:
        """Return the stored row count of each star schema table."""
        count_dfs = [
            self.read(table).select(
                F.lit(name).alias("table_name"), F.count("*").alias("row_count")
            )
            for name, table in STAR_TABLES.items()
        ]
        return reduce(DataFrame.union, count_dfs)

    def create_views(self) -> None:
        """Register each star schema table as a temporary view of the same name."""
        for name in STAR_TABLES:
            self.table(name).createOrReplaceTempView(name)

    def sql(self, query: str) -> DataFrame:
        """Run a SQL query against the star schema tables."""
        self.create_views()
        return self.spark.sql(query)
