"""Load clean files into the star schema, either as a full rebuild or incrementally.

A load first validates the trips without modifying the warehouse, so an aborted strict load leaves it unchanged. It
then writes the tables, checks every rule against the written data, and finally registers the files in the ledger.
Facts are written without a shuffle, except for the few rows renumbered to fill the id gaps left by rejected trips.
"""

from __future__ import annotations

import logging
from collections import Counter
from collections.abc import Collection
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.cleaning.clean_files import CleanFiles
from tripmart.cleaning.rules import PICKUP_COLUMN
from tripmart.functions.wall_clock import truncate_to_hour
from tripmart.operators.numbering import RowPositions, with_row_address
from tripmart.period import Period
from tripmart.session import run_concurrently
from tripmart.sources.scratch import materialize, write_table
from tripmart.sources.table_folder import Partitions, Table
from tripmart.warehouse.constraints import (
    FACT_RULES,
    RULES,
    IntegrityError,
    check_tables,
)
from tripmart.warehouse.dimensions import (
    CODE_TABLES,
    CodeDimensions,
    read_code_dimensions,
    build_time_dimension,
)
from tripmart.warehouse.facts import build_fact_rows, with_rejection_reason
from tripmart.warehouse.tables import (
    ARCHIVED_FACTS,
    ARCHIVED_HOURS,
    CODES_AT_LOAD,
    DIM_TIME,
    FACT_TRIP,
    REJECTED_TRIPS,
    AUXILIARY_TABLES,
    Warehouse,
)

log = logging.getLogger(__name__)


def rebuild(
    warehouse: Warehouse,
    clean: CleanFiles,
    names: Collection[str],
    dimensions: CodeDimensions,
    strict: bool,
) -> None:
    """Overwrite the warehouse with the named clean files, restarting ids at 1.

    Trips that violate a rule are quarantined in ``rejected_trips``, or abort the load if ``strict``.
    """
    batch, _ = run_concurrently(
        warehouse.spark,
        [
            partial(_LoadBatch, clean, names, dimensions, strict),
            partial(check_tables, dimensions, dimensions, strict),
        ],
    )
    warehouse.journal.clear()
    stale_tables = [
        table for table in AUXILIARY_TABLES if warehouse.root.has(table.name)
    ]
    run_concurrently(
        warehouse.spark,
        [
            partial(batch.write_trips, warehouse, partitions=None),
            partial(warehouse.replace, DIM_TIME, batch.new_hours),
            *(
                partial(warehouse.replace, table, dimensions[table.name])
                for table in CODE_TABLES
            ),
            *(
                partial(warehouse.replace, table, warehouse.read(table, []))
                for table in stale_tables
            ),
        ],
    )
    if not batch.fact_count:
        # Readers without an explicit schema need at least one file to infer it from.
        write_table(
            warehouse.read(FACT_TRIP, []).drop("segment"),
            warehouse.root / f"{FACT_TRIP.name}/segment=none",
        )
    validate_and_register(warehouse, batch.entries, clean.period, batch.fact_count)


def extend(
    warehouse: Warehouse, clean: CleanFiles, names: Collection[str], strict: bool
) -> None:
    """Incrementally load the named clean files, replacing only the facts previously loaded from them.

    New hours and trips get the next available ids. Files left unfinished by an interrupted load are included.
    """
    names = sorted({*names, *warehouse.unfinished_files})
    batch = _LoadBatch(
        clean,
        names,
        read_code_dimensions(warehouse),
        strict,
        known_hours=warehouse.all_hours(),
    )
    warehouse.journal.update(unfinished=names)
    _remove_superseded_facts(
        warehouse, [name for name in names if name in warehouse.ledger]
    )
    # Coalesce to one file so the append is atomic. After an interruption, the hours either exist or are appended again.
    append_hours = partial(warehouse.append, DIM_TIME, batch.new_hours.coalesce(1))
    run_concurrently(
        warehouse.spark, [partial(batch.write_trips, warehouse, names), append_hours]
    )
    validate_and_register(
        warehouse,
        batch.entries,
        warehouse.period.extended_by(clean.period),
        batch.fact_count,
    )


def resume_interrupted_load(warehouse: Warehouse, output_dir: str) -> None:
    """Reload any files left unfinished by an interrupted job."""
    if warehouse.unfinished_files:
        extend(warehouse, CleanFiles(warehouse.spark, output_dir), [], strict=False)


def add_new_codes(warehouse: Warehouse, lookups: CodeDimensions, strict: bool) -> None:
    """Insert new zones, payment codes and vendors from the lookup tables. Existing rows are not updated."""
    check_tables(lookups, lookups, strict)

    def insert_new_rows(table: Table) -> None:
        primary_key = list(RULES[table.name].keys["primary_key"])
        new_rows = lookups[table.name].join(
            warehouse.read(table), primary_key, "left_anti"
        )
        if not new_rows.isEmpty():
            warehouse.append(table, new_rows)

    run_concurrently(
        warehouse.spark, [partial(insert_new_rows, table) for table in CODE_TABLES]
    )


def validate_and_register(
    warehouse: Warehouse,
    entries: dict[str, dict[str, int]],
    period: Period,
    ids_taken: int,
) -> None:
    """Validate the time dimension and the facts written for ``entries``, then register those files in the ledger."""
    restore_archived_hours(warehouse, warehouse.read(FACT_TRIP, entries))
    written_tables = {
        FACT_TRIP.name: warehouse.facts_of(entries),
        DIM_TIME.name: warehouse.all_hours(),
    }
    tables = read_code_dimensions(warehouse) | written_tables
    checks = [
        partial(check_tables, tables, [name], strict=True) for name in written_tables
    ]
    row_counts, *_ = run_concurrently(
        warehouse.spark,
        [*checks, partial(_snapshot_codes, warehouse, tables, list(entries))],
    )
    if row_count_diff := row_counts[FACT_TRIP.name] - sum(
        entry["facts"] for entry in entries.values()
    ):
        raise IntegrityError({f"{FACT_TRIP.name}.row_count": abs(row_count_diff)})
    warehouse.journal.update(
        period=period,
        files=warehouse.ledger | entries,
        editions=warehouse.editions | dict.fromkeys(entries, warehouse.journal.version),
        last_trip_id=warehouse.last_trip_id + ids_taken,
        unfinished=[],
    )
    for name, entry in entries.items():
        log.info(
            "Loaded %s: %d facts, %d trips rejected",
            name,
            entry["facts"],
            entry["rejected"],
        )


def restore_archived_hours(warehouse: Warehouse, facts: DataFrame) -> None:
    """Restore archived hours referenced by late-arriving facts to ``dim_time``, and extend the live period to match."""
    if warehouse.moves:
        referenced_hours = warehouse.archived(ARCHIVED_HOURS).join(
            facts.select("time_id").distinct(), "time_id", "left_semi"
        )
        warehouse.append(
            DIM_TIME,
            referenced_hours.join(
                warehouse.read(DIM_TIME), "time_id", "left_anti"
            ).coalesce(1),
        )
        (min_date,) = warehouse.read(DIM_TIME).select(F.min("pickup_date")).first()
        if min_date and min_date < warehouse.live_period.start:
            warehouse.journal.update(live_from=min_date)


def _remove_superseded_facts(warehouse: Warehouse, names: list[str]) -> None:
    """Delete the facts of reloaded files from the compacted segments and the archive."""
    is_superseded = F.col("source_file").isin(names)
    if names and warehouse.compacted:
        warehouse.remove_facts(is_superseded, warehouse.compacted)
    if names and warehouse.moves:
        archive = warehouse.archive.resume()
        if partitions := ARCHIVED_FACTS.partitions_of(
            archive.read(ARCHIVED_FACTS, warehouse.moves).where(is_superseded)
        ):
            archive.rewrite(
                {
                    ARCHIVED_FACTS: archive.read(ARCHIVED_FACTS, partitions).where(
                        ~is_superseded
                    )
                },
                partitions,
            )


def _snapshot_codes(
    warehouse: Warehouse, dimensions: CodeDimensions, names: list[str]
) -> None:
    code_dfs = [
        dimensions[fk.table].selectExpr(f"'{rule}'", fk.key)
        for rule, fk in FACT_RULES.codes.items()
    ]
    codes = reduce(DataFrame.union, code_dfs).toDF("rule", "code").coalesce(1)
    warehouse.put(
        CODES_AT_LOAD,
        codes.withColumn("source_file", F.explode(F.lit(names).cast("array<string>"))),
    )


class _LoadBatch:
    """A batch of clean files to load into the warehouse. Its trips are validated on construction."""

    def __init__(
        self,
        clean: CleanFiles,
        names: Collection[str],
        dimensions: CodeDimensions,
        strict: bool,
        known_hours: DataFrame | None = None,
    ) -> None:
        row_counts = {name: clean.files[name]["rows_after"] for name in names}
        # Row addresses require a file-backed DataFrame, and cleaning writes no files when it drops every row.
        trips = with_row_address(
            clean.trips(names)
            if any(row_counts.values())
            else materialize(clean.trips(names))
        )
        checked_trips = with_rejection_reason(trips, dimensions)
        (self._rejected, rejected_counts), (self._positions, self.new_hours) = (
            run_concurrently(
                clean.spark,
                [
                    partial(
                        _quarantine_rejected_trips,
                        checked_trips.where("reason IS NOT NULL"),
                        strict,
                    ),
                    partial(_compute_positions_and_new_hours, trips, known_hours),
                ],
            )
        )
        self._accepted = checked_trips.where("reason IS NULL")
        self._all_hours = (
            self.new_hours if known_hours is None else known_hours.union(self.new_hours)
        )
        self.fact_count = sum(row_counts.values()) - rejected_counts.total()
        self.entries = {
            name: {
                "facts": count - rejected_counts[name],
                "rejected": rejected_counts[name],
            }
            for name, count in row_counts.items()
        }

    def write_trips(self, warehouse: Warehouse, partitions: Partitions) -> None:
        """Overwrite the given partitions with the batch's facts and rejected trips."""
        in_place_trips = self._positions.staying(self._accepted, self.fact_count)
        facts = build_fact_rows(in_place_trips, warehouse.last_trip_id, self._all_hours)
        _, renumbered_facts, _ = run_concurrently(
            warehouse.spark,
            [
                partial(warehouse.replace, FACT_TRIP, facts, partitions),
                partial(self._moved_facts, warehouse.last_trip_id),
                partial(warehouse.replace, REJECTED_TRIPS, self._rejected, partitions),
            ],
        )
        if renumbered_facts is not None:
            warehouse.append(FACT_TRIP, renumbered_facts)

    def _moved_facts(self, last_trip_id: int) -> DataFrame | None:
        if not any(entry["rejected"] for entry in self.entries.values()):
            return None
        renumbered_trips = self._positions.moving(
            self._accepted, self.fact_count, left_out=self._rejected
        )
        return materialize(
            build_fact_rows(renumbered_trips, last_trip_id, self._all_hours)
        )


def _compute_positions_and_new_hours(
    trips: DataFrame, known_hours: DataFrame | None
) -> list:
    """Compute row positions and new ``dim_time`` rows from a single scan that counts trips per data file and hour."""
    hourly_counts = trips.groupBy(
        "file_path", "source_file", truncate_to_hour(PICKUP_COLUMN).alias(PICKUP_COLUMN)
    ).count()
    counts = materialize(hourly_counts)
    tasks = [
        partial(RowPositions, counts, "sum(count)"),
        lambda: materialize(build_time_dimension(counts, known_hours)),
    ]
    return run_concurrently(trips.sparkSession, tasks)


def _quarantine_rejected_trips(
    rejected: DataFrame, strict: bool
) -> tuple[DataFrame, Counter[str]]:
    """Materialize the rejected trips and count them per source file."""
    # Rejected trips are few but spread across partitions. Without rebalancing, every scan task would write a tiny file.
    rejected = materialize(rejected.hint("rebalance"))
    counts_by_file: Counter[str] = Counter()
    counts_by_rule: Counter[str] = Counter()
    for name, reason, count in (
        rejected.groupBy("source_file", "reason").count().collect()
    ):
        counts_by_file[name] += count
        counts_by_rule[f"{FACT_TRIP.name}.{reason}"] += count
    if strict and counts_by_rule:
        raise IntegrityError(counts_by_rule)
    return rejected, counts_by_file
