"""The answers to the twelve standard questions as CSV files."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tripmart.analytics import standard
from tripmart.session import run_concurrently
from tripmart.sources.csv_files import write_csv_file
from tripmart.sources.files import join
from tripmart.sources.inputs import Inputs
from tripmart.sources.schemas import BIGINT, INT, TEXT, struct
from tripmart.sources.scratch import create_local_table, resolve_output_folder
from tripmart.warehouse.load import open_or_build
from tripmart.warehouse.star import Star

log = logging.getLogger(__name__)

RESULTS_FOLDER = "results"

EXPORT_MANIFEST_SCHEMA = struct(
    query_number=INT,
    file_name=TEXT,
    header=TEXT,
    row_count=BIGINT,
    trip_count_sum=BIGINT,
)

TIME_SUMMARY_KEYS = ("pickup_date", "hour", "payment_id", "service_id")
ZONE_SUMMARY_KEYS = ("pickup_location_id", "hour")


@dataclass(frozen=True)
class ReportSpec:
    """A report function and, optionally, the grouping keys of a summary it can read instead of the fact table."""

    report: Callable[[SparkSession, Star], DataFrame]
    summary_keys: tuple[str, ...] = ()


REPORT_CATALOGUE = {
    1: ReportSpec(standard.trip_count_rollup, TIME_SUMMARY_KEYS),
    2: ReportSpec(standard.revenue_rollup, TIME_SUMMARY_KEYS),
    3: ReportSpec(standard.zone_fares, ZONE_SUMMARY_KEYS),
    4: ReportSpec(standard.borough_durations, ZONE_SUMMARY_KEYS),
    5: ReportSpec(standard.january_days, TIME_SUMMARY_KEYS),
    6: ReportSpec(standard.cash_months, TIME_SUMMARY_KEYS),
    7: ReportSpec(standard.hour_weekday_demand, TIME_SUMMARY_KEYS),
    8: ReportSpec(standard.length_by_payment),
    9: ReportSpec(standard.top_pickup_zones, ZONE_SUMMARY_KEYS),
    10: ReportSpec(standard.tip_ranking),
    11: ReportSpec(standard.borough_peak_hours, ZONE_SUMMARY_KEYS),
    12: ReportSpec(standard.vendor_months, TIME_SUMMARY_KEYS),
}


def export_olap_results(
    spark: SparkSession, source: str | Inputs, output_dir: str | None = None
) -> DataFrame:
    """Answer the twelve standard questions from the warehouse, as ``<output_dir>/results/result_q<N>.csv``.

    Returns a row per file, with figures that are read back from it.
    """
    output_dir = resolve_output_folder(spark, output_dir)
    return export_results(
        Star.from_warehouse(open_or_build(spark, source, output_dir)), output_dir
    )


def export_results(
    star: Star, output_dir: str, catalogue: Mapping[int, ReportSpec] = REPORT_CATALOGUE
) -> DataFrame:
    """Write one sorted CSV file per report, overwriting previous exports. Dashboards depend on all twelve."""
    if list(catalogue) != list(range(1, 13)):
        raise ValueError(
            f"The catalogue must hold exactly the questions 1 to 12 in order, not {list(catalogue)}"
        )
    report_sources = resolve_report_sources(star, catalogue)

    def export_report(number: int) -> tuple[int, str, str, int, int]:
        file_name = f"result_q{number}.csv"
        report_df = catalogue[number].report(star.spark, report_sources[number])
        written_df = write_csv_file(
            report_df, join(output_dir, RESULTS_FOLDER), file_name
        )
        row_count, trip_count = written_df.selectExpr(
            "count(*)", "coalesce(sum(trip_count), 0)"
        ).first()
        log.info("Exported %s: %d rows", file_name, row_count)
        return number, file_name, ",".join(written_df.columns), row_count, trip_count

    manifest_rows = run_concurrently(
        star.spark, [partial(export_report, number) for number in catalogue]
    )
    return create_local_table(star.spark, manifest_rows, EXPORT_MANIFEST_SCHEMA)


def resolve_report_sources(
    star: Star, specs: Mapping[int, ReportSpec]
) -> dict[int, Star]:
    """Map each report number to its source. Reports with the same summary keys share one fact table scan."""
    key_sets = sorted({spec.summary_keys for spec in specs.values()} - {()})
    summaries = dict(
        zip(
            key_sets,
            run_concurrently(
                star.spark, [partial(star.summarized, *keys) for keys in key_sets]
            ),
        )
    )
    return {
        number: summaries.get(spec.summary_keys, star) for number, spec in specs.items()
    }
