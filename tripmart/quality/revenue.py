"""Revenue quality checks: duplicate trips, refunds and mismatched totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.cleaning.rules import (
    DROPOFF_COLUMN,
    MAX_FARE,
    PICKUP_COLUMN,
    clean_trips,
    cleaning_rules,
    fill_tip_and_add_duration,
)
from tripmart.functions.exact import hundredths_to_decimal, to_hundredths
from tripmart.operators.sizing import prefilter_by_keys
from tripmart.sources.inputs import Inputs
from tripmart.sources.scratch import materialize
from tripmart.warehouse.dimensions import build_code_dimensions
from tripmart.warehouse.facts import (
    filter_valid_trips,
    select_trip_measures,
    with_rejection_reason,
)

# Trips have no ID, so these columns serve as the natural key of a ride.
RIDE_KEY_COLUMNS = (
    "vendorid",
    PICKUP_COLUMN,
    DROPOFF_COLUMN,
    "pulocationid",
    "dolocationid",
)

IS_REFUND = f"fare_amount < 0 AND fare_amount > -{MAX_FARE}"

EXTRA_CHARGES = ("surcharge_amount", "tolls_amount")

# Extra charges of this magnitude or more are invalid, so the total cannot be checked against them.
MAX_EXTRA_CHARGE = 1_000_000


def repeated_trips(spark: SparkSession, source: str | Inputs) -> DataFrame:
    """Find duplicate clean trips within or across files. The warehouse does not deduplicate them."""
    inputs = Inputs.of(spark, source)
    keys = [*RIDE_KEY_COLUMNS, "trip_distance", "fare_amount"]
    trips = clean_trips(inputs.table("raw_trips"), inputs.period).withColumn(
        "trip_hash", F.xxhash64(*keys)
    )
    duplicate_hashes = materialize(
        trips.groupBy("trip_hash").count().where("count > 1").drop("count")
    )
    # The collect_set result is bounded by the number of source files, however many duplicates a trip has.
    return (
        prefilter_by_keys(trips, duplicate_hashes, ["trip_hash"])
        .groupBy(*keys)
        .agg(F.count("*").alias("copies"), F.collect_set("source_file").alias("files"))
        .where("copies > 1")
        .selectExpr(
            *keys,
            "copies",
            "CAST(size(files) AS BIGINT) AS file_count",
            "array_min(files) AS first_file",
        )
    )


def match_fare_reversals(spark: SparkSession, source: str | Inputs) -> DataFrame:
    """Report, per vendor and month, the refund count, how many match a clean trip, and the overstated fares.

    Cleaning drops a refund but keeps the original charge. Rows are matched by count rather than one-to-one:
    r refunds and c charges with the same ride key and fare give min(r, c) matches.
    """
    inputs = Inputs.of(spark, source)
    raw_trips = inputs.table("raw_trips").withColumn(
        "fare_cents", F.expr(to_hundredths("abs(fare_amount)"))
    )
    keys = [*RIDE_KEY_COLUMNS, "fare_cents"]
    refund_rows = raw_trips.where(IS_REFUND).where(
        inputs.period.holds_time(PICKUP_COLUMN)
    )
    refunds = materialize(refund_rows.groupBy(*keys).agg(F.count("*").alias("refunds")))
    candidates = prefilter_by_keys(clean_trips(raw_trips, inputs.period), refunds, keys)
    charges = candidates.groupBy(*keys).agg(F.count("*").alias("charges"))
    return (
        refunds.join(charges, keys, "left")
        .withColumn("matches", F.expr("least(refunds, coalesce(charges, 0))"))
        .groupBy(
            "vendorid", F.expr(f"CAST(month({PICKUP_COLUMN}) AS SMALLINT) AS month")
        )
        .agg(
            F.sum("refunds").alias("reversal_count"),
            F.sum("matches").alias("matched_count"),
            hundredths_to_decimal("sum(matches * fare_cents)").alias("matched_fares"),
        )
    )


def net_monthly_revenue(spark: SparkSession, source: str | Inputs) -> DataFrame:
    """Compute each vendor's monthly revenue, both as loaded in the warehouse and net of duplicates and refunds.

    Net revenue deduplicates facts by ride key and fare, keeping the highest total, and excludes refunded rides.
    """
    inputs = Inputs.of(spark, source)
    trips = fill_tip_and_add_duration(inputs.table("raw_trips"))
    rides = (
        with_rejection_reason(
            trips, build_code_dimensions(inputs), first=cleaning_rules(inputs.period)
        )
        .where(f"reason IS NULL OR {IS_REFUND}")
        .withColumn(
            "cents",
            F.expr(f"IF(reason IS NULL, {to_hundredths('total_amount')}, NULL)"),
        )
        .groupBy(*RIDE_KEY_COLUMNS, F.expr(to_hundredths("abs(fare_amount)")))
        .agg(
            F.count("cents").alias("facts"),
            F.sum("cents").alias("all_cents"),
            F.max("cents").alias("cents"),
            F.expr(f"count_if({IS_REFUND}) > 0 AS is_refunded"),
        )
        .where("facts > 0")
    )
    return rides.groupBy(
        F.expr("vendorid AS service_id"),
        F.expr(f"CAST(month({PICKUP_COLUMN}) AS SMALLINT) AS month"),
    ).agg(
        F.sum("facts").alias("trip_count"),
        F.expr("count_if(NOT is_refunded) AS net_trips"),
        hundredths_to_decimal("sum(all_cents)").alias("total_revenue"),
        hundredths_to_decimal("sum(all_cents - cents)").alias("repeated_revenue"),
        hundredths_to_decimal("sum(IF(is_refunded, cents, 0))").alias(
            "refunded_revenue"
        ),
        hundredths_to_decimal("sum(IF(is_refunded, 0, cents))").alias("net_revenue"),
    )


def total_amount_audit(spark: SparkSession, source: str | Inputs) -> DataFrame:
    """Count and sum the mismatches between total and fare + tip + surcharge + tolls, per vendor and month."""
    inputs = Inputs.of(spark, source)
    valid_trips = filter_valid_trips(
        clean_trips(inputs.table("raw_trips"), inputs.period),
        build_code_dimensions(inputs),
    )
    # Evaluates to null if any charge is null, NaN or out of range.
    extra_cents_sql = " + ".join(
        f"IF(abs({name}) < {MAX_EXTRA_CHARGE}, {to_hundredths(name)}, NULL)"
        for name in EXTRA_CHARGES
    )
    return (
        select_trip_measures(valid_trips, f"{extra_cents_sql} AS extra_cents")
        .withColumn(
            "difference", F.expr("total_cents - fare_cents - tip_cents - extra_cents")
        )
        .groupBy("service_id", F.expr("CAST(month(pickup_date) AS SMALLINT) AS month"))
        .agg(
            F.expr("count(*) AS trip_count"),
            F.expr("count_if(difference IS NULL) AS unchecked_count"),
            F.expr("count_if(difference <> 0) AS mismatch_count"),
            hundredths_to_decimal("coalesce(sum(difference), 0)").alias(
                "net_difference"
            ),
            hundredths_to_decimal("coalesce(sum(abs(difference)), 0)").alias(
                "absolute_difference"
            ),
        )
    )
