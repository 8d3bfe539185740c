"""Query interface over the facts and dimensions, used by the reports."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.cleaning.rules import clean_trips
from tripmart.functions.wall_clock import calendar_columns
from tripmart.operators.sizing import broadcast_if_small
from tripmart.period import Period
from tripmart.sources.inputs import Inputs
from tripmart.sources.scratch import materialize
from tripmart.warehouse.dimensions import (
    CodeDimensions,
    build_code_dimensions,
    read_code_dimensions,
)
from tripmart.warehouse.facts import (
    CODE_COLUMNS,
    HUNDREDTHS_COLUMNS,
    filter_valid_trips,
    select_trip_measures,
)
from tripmart.warehouse.tables import (
    DIM_DROPOFF_LOCATION,
    DIM_PAYMENT,
    DIM_PICKUP_LOCATION,
    DIM_SERVICE,
    FACT_TRIP,
    Warehouse,
)

PICKUP_ZONE = "pickup_location_id"

ROUTE = ("pickup_location_id", "dropoff_location_id")

ADDITIVE_MEASURES = ("trip_count", *HUNDREDTHS_COLUMNS.values(), "passenger_count")

# Maps each foreign key of the fact table to its dimension table, join key and attribute columns.
DIMENSION_LOOKUPS = {
    "pickup_location_id": (
        DIM_PICKUP_LOCATION,
        "location_id",
        ("zone", "borough", "city"),
    ),
    "dropoff_location_id": (
        DIM_DROPOFF_LOCATION,
        "location_id",
        ("zone AS dropoff_zone", "borough AS dropoff_borough", "city AS dropoff_city"),
    ),
    "payment_id": (DIM_PAYMENT, "payment_id", ("payment_type", "payment_category")),
    "service_id": (DIM_SERVICE, "service_id", ("vendor_name", "service_type")),
}


@dataclass(frozen=True)
class Star:
    """Facts and dimensions, either read from a warehouse or derived from the raw inputs on the fly.

    ``trips`` has the columns of ``select_trip_measures`` and a ``trip_count`` of 1. ``editions`` (the version of each
    source file) is only populated when reading from a warehouse.
    """

    trips: DataFrame
    dimensions: CodeDimensions
    period: Period
    editions: Mapping[str, int] = field(default_factory=dict)

    @classmethod
    def of(cls, spark: SparkSession, source: Source) -> Star:
        """Return an existing ``Star`` unchanged, or create one from a load's output folder or from raw inputs."""
        if isinstance(source, Star):
            return source
        if Warehouse.exists(spark, source):
            return cls.from_warehouse(Warehouse.open(spark, source))
        return cls.from_inputs(Inputs.of(spark, source))

    @classmethod
    def from_inputs(cls, inputs: Inputs) -> Star:
        """Derive the facts that a load would produce. Cleaning and validation run within each report's single scan."""
        return cls.from_raw(
            inputs.table("raw_trips"), build_code_dimensions(inputs), inputs.period
        )

    @classmethod
    def from_raw(
        cls, raw_df: DataFrame, dimensions: CodeDimensions, period: Period
    ) -> Star:
        """Derive the facts from a batch or streaming DataFrame of raw trips."""
        valid_df = filter_valid_trips(clean_trips(raw_df, period), dimensions)
        return cls(
            select_trip_measures(valid_df, "1L AS trip_count"), dimensions, period
        )

    @classmethod
    def from_warehouse(cls, warehouse: Warehouse) -> Star:
        """Read the facts and dimensions stored in a warehouse."""
        trips_df = warehouse.read(FACT_TRIP).selectExpr(
            "source_file",
            "pickup_at",
            "dropoff_at",
            "pickup_date",
            "hour",
            *CODE_COLUMNS,
            *(
                f"CAST(rint({measure} * 100D) AS BIGINT) AS {alias}"
                for measure, alias in HUNDREDTHS_COLUMNS.items()
            ),
            "passenger_count",
            "1L AS trip_count",
        )
        return cls(
            trips_df,
            read_code_dimensions(warehouse),
            warehouse.live_period,
            warehouse.editions,
        )

    @property
    def spark(self) -> SparkSession:
        return self.trips.sparkSession

    @property
    def locations(self) -> DataFrame:
        return self.dimensions[DIM_PICKUP_LOCATION.name]

    def where(self, condition: str) -> Star:
        """Filter the facts by a SQL condition."""
        return replace(self, trips=self.trips.where(condition))

    def with_column(self, name: str, expression: str) -> Star:
        """Add a derived column to the facts for use as a grouping key."""
        return replace(self, trips=self.trips.withColumn(name, F.expr(expression)))

    def with_month(self) -> Star:
        """Add the pickup ``month`` (1 to 12) so that the facts can be grouped by it directly."""
        return self.with_column("month", "CAST(month(pickup_date) AS SMALLINT)")

    def where_named(self, foreign_key: str, condition: str) -> Star:
        """Filter the facts by a SQL condition on the dimension that ``foreign_key`` references."""
        matching_keys_df = self._names(foreign_key).where(condition).select(foreign_key)
        return replace(
            self, trips=self.trips.join(matching_keys_df, foreign_key, "left_semi")
        )

    def totals(self, *keys: str) -> DataFrame:
        """Group the facts by ``keys`` and sum the additive measures.

        Reports aggregate first and add dimension attributes, subtotals and ranks afterwards. With partial aggregation,
        each task shuffles one row per group, regardless of the number of trips. Spark prunes any unused sums.
        """
        agg_exprs = [
            F.expr(f"sum({measure}) AS {measure}")
            for measure in ADDITIVE_MEASURES
            if measure not in keys
        ]
        return self.trips.groupBy(*keys).agg(*agg_exprs)

    def named(self, df: DataFrame, *foreign_keys: str) -> DataFrame:
        """Join the dimension attributes for ``foreign_keys``, and add calendar columns if ``df`` has ``pickup_date``."""
        for foreign_key in foreign_keys:
            df = df.join(self._names(foreign_key), foreign_key)
        return (
            df.withColumns(calendar_columns("pickup_date"))
            if "pickup_date" in df.columns
            else df
        )

    def named_totals(self, *keys: str) -> DataFrame:
        """Return ``totals`` joined with the dimension attributes for every foreign key in ``keys``."""
        return self.named(
            self.totals(*keys), *(key for key in keys if key in DIMENSION_LOOKUPS)
        )

    def summarized(self, *keys: str) -> Star:
        """Return a ``Star`` over materialized totals, so reports that need only ``keys`` avoid rescanning the facts."""
        return replace(self, trips=materialize(self.totals(*keys)))

    def _names(self, foreign_key: str) -> DataFrame:
        table, join_key, attributes = DIMENSION_LOOKUPS[foreign_key]
        return broadcast_if_small(self.dimensions[table.name]).selectExpr(
            f"{join_key} AS {foreign_key}", *attributes
        )


Source = str | Inputs | Star
