"""The cleaning stage: write one clean partition per monthly file and report dropped row counts."""

from __future__ import annotations

import logging
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.cleaning.rules import clean_trips, is_clean
from tripmart.functions.exact import exact_ratio
from tripmart.operators.rollups import file_report_level, rollup_with_total
from tripmart.period import Period
from tripmart.session import run_concurrently
from tripmart.sources.files import join
from tripmart.sources.inputs import Inputs
from tripmart.sources.schemas import CLEAN_TRIPS_SCHEMA
from tripmart.sources.scratch import resolve_output_folder
from tripmart.sources.table_folder import Table, TableFolder

log = logging.getLogger(__name__)

CLEAN_TABLE = Table("trips", CLEAN_TRIPS_SCHEMA, partition_by=("source_file",))


def clean_monthly_files(
    spark: SparkSession, source: str | Inputs, output_dir: str | None = None
) -> DataFrame:
    """Write the valid trips as Parquet, partitioned by monthly source file, and return them.

    A rerun overwrites previous output. Row counts before and after cleaning are logged per file and in total.
    """
    return clean_inputs(
        Inputs.of(spark, source), resolve_output_folder(spark, output_dir)
    ).trips()


def clean_report(spark: SparkSession, source: str | Inputs) -> DataFrame:
    """Count the rows that cleaning keeps and drops, per monthly file and in total, without writing any output."""
    inputs = Inputs.of(spark, source)
    file_counts = (
        inputs.table("raw_trips")
        .groupBy("source_file")
        .agg(
            F.expr("count(*) AS raw"),
            F.expr(f"count_if({is_clean(inputs.period)}) AS kept"),
        )
    )
    totals = rollup_with_total(
        file_counts,
        ["source_file"],
        F.expr("coalesce(sum(raw), 0) AS rows_before"),
        F.expr("coalesce(sum(kept), 0) AS rows_after"),
    )
    return totals.select(
        file_report_level(),
        "source_file",
        "rows_before",
        "rows_after",
        F.expr("rows_before - rows_after AS rows_dropped"),
        exact_ratio(
            "rows_before - rows_after", "rows_before", times=100, precision=4, scale=1
        ).alias("dropped_pct"),
    ).orderBy(F.asc_nulls_last("source_file"))


def clean_inputs(inputs: Inputs, output_dir: str) -> CleanFiles:
    """Clean all raw trips and write them to the output folder."""
    inputs.require("raw_trips")
    clean_files = CleanFiles(inputs.spark, output_dir)
    clean_files.replace_all(inputs.table("raw_trips"), inputs.period)
    return clean_files


class CleanFiles(TableFolder):
    """The clean trips table under ``<output_dir>/clean``, written without a shuffle.

    The journal stores each source file's row counts before and after cleaning. A file is recorded only after its
    partition is fully written, so downstream stages never treat a partial write as complete.
    """

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        super().__init__(spark, join(output_dir, "clean"))

    @property
    def is_complete(self) -> bool:
        """Whether the table has been written and has no partially written partitions."""
        return "period" in self.journal.notes and not self.journal.notes.get(
            "unfinished"
        )

    @property
    def period(self) -> Period:
        return Period.parse(self.journal.notes["period"])

    @property
    def files(self) -> dict[str, dict[str, int]]:
        """The ``rows_before`` and ``rows_after`` counts per source file, sorted by name in code point order."""
        return self.journal.notes.get("files", {})

    def trips(self, file_names: Collection[str] | None = None) -> DataFrame:
        """Read the clean trips, optionally restricted to the given source files."""
        return self.read(CLEAN_TABLE, file_names)

    def replace_all(self, raw_df: DataFrame, period: Period) -> None:
        """Clean the raw trips and overwrite the entire table."""
        self.journal.clear()
        _, rows_before = run_concurrently(
            self.spark,
            [
                lambda: self.replace(CLEAN_TABLE, clean_trips(raw_df, period)),
                lambda: _count_rows_per_file(raw_df),
            ],
        )
        self.journal.update(period=period, files=self._account_for(rows_before))

    def replace_files(self, raw_df: DataFrame, period: Period) -> list[str]:
        """Clean ``raw_df``, overwrite only the partitions of its source files, and return those file names."""
        rows_before = _count_rows_per_file(raw_df)
        file_names = sorted(rows_before)
        other_unfinished = set(self.journal.notes.get("unfinished", [])).difference(
            file_names
        )
        covered_period = (
            self.period.extended_by(period)
            if "period" in self.journal.notes
            else period
        )
        self.journal.update(unfinished=sorted(other_unfinished.union(file_names)))
        self.replace(CLEAN_TABLE, clean_trips(raw_df, period), file_names)
        file_counts = self.files | self._account_for(rows_before)
        self.journal.update(
            period=covered_period,
            files=file_counts,
            unfinished=sorted(other_unfinished),
        )
        return file_names

    def _account_for(self, rows_before: dict[str, int]) -> dict[str, dict[str, int]]:
        rows_after = dict.fromkeys(rows_before, 0) | _count_rows_per_file(
            self.trips(rows_before)
        )
        for name in sorted(rows_before):
            log_dropped_rows(name, rows_before[name], rows_after[name])
        log_dropped_rows(
            "all files", sum(rows_before.values()), sum(rows_after.values())
        )
        return {
            name: {"rows_before": rows_before[name], "rows_after": rows_after[name]}
            for name in rows_before
        }


def _count_rows_per_file(trips: DataFrame) -> dict[str, int]:
    return dict(trips.groupBy("source_file").count().collect())


def log_dropped_rows(name: str, rows_before: int, rows_after: int) -> None:
    dropped_pct = 100 * (rows_before - rows_after) / max(rows_before, 1)
    log.info(
        "Cleaned %s: %d rows before, %d after, %.1f%% dropped",
        name,
        rows_before,
        rows_after,
        dropped_pct,
    )
