"""Pre-aggregated extracts for the six dashboard charts, so dashboards do not need to load the fact table."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.exports.results import REPORT_CATALOGUE, resolve_report_sources
from tripmart.session import run_concurrently
from tripmart.sources.csv_files import write_csv_file
from tripmart.sources.files import join
from tripmart.sources.schemas import DECIMAL_TOTAL
from tripmart.sources.scratch import resolve_output_folder
from tripmart.warehouse.star import Source, Star


@dataclass(frozen=True)
class Chart:
    """A chart's source report number and the columns to plot. Values are summed by label and series."""

    question: int
    label: str
    series: str
    value: str
    rows: str = "true"
    largest_first: bool = False

    def points(self, report_df: DataFrame) -> DataFrame:
        """Filter, aggregate and sort the report output into the chart's data points."""
        value_order = [F.desc(self.value)] if self.largest_first else []
        aggregated_df = (
            report_df.where(self.rows)
            .groupBy(self.label, self.series)
            .agg(F.sum(self.value).alias(self.value))
        )
        return aggregated_df.orderBy(*value_order, self.label, self.series)


CHARTS = {
    "revenue_by_month": Chart(
        2, "month", "quarter", "total_revenue", rows="rollup_level = 'month'"
    ),
    "demand_by_hour": Chart(7, "hour", "day_type", "trip_count"),
    "top_zones": Chart(9, "zone", "borough", "trip_count", largest_first=True),
    "tip_by_payment": Chart(
        10, "payment_type", "payment_category", "avg_tip_percentage", largest_first=True
    ),
    "duration_by_borough": Chart(
        4, "borough", "city", "avg_trip_duration_minutes", largest_first=True
    ),
    "heatmap_hour_dow": Chart(7, "hour", "day_of_week", "trip_count"),
}


def export_chart_extracts(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Export each dashboard chart's data as a small CSV file, so the dashboard does not load the fact table.

    Writes ``<output_dir>/charts/<chart>.csv`` and returns the data points of all charts, read back from the files.
    """
    charts_dir = join(resolve_output_folder(spark, output_dir), "charts")
    report_sources = resolve_report_sources(
        Star.of(spark, source),
        {chart.question: REPORT_CATALOGUE[chart.question] for chart in CHARTS.values()},
    )

    def export_chart(name: str, chart: Chart) -> DataFrame:
        report_df = REPORT_CATALOGUE[chart.question].report(
            spark, report_sources[chart.question]
        )
        return write_csv_file(
            chart.points(report_df), charts_dir, f"{name}.csv"
        ).select(
            F.lit(name).alias("chart"),
            F.col(chart.label).cast("string").alias("label"),
            F.col(chart.series).cast("string").alias("series"),
            F.col(chart.value).cast(DECIMAL_TOTAL).alias("value"),
        )

    points_df = reduce(
        DataFrame.union,
        run_concurrently(
            spark, [partial(export_chart, *item) for item in CHARTS.items()]
        ),
    )
    # CSV does not distinguish empty strings from nulls. Labels are never null, so restore the empty strings.
    return points_df.fillna("", ["label", "series"])
