"""Reports on the rows rejected before the fact table, and their rejection reasons."""

from __future__ import annotations

import logging
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.cleaning.rules import (
    FILLED_TIP_SQL,
    PICKUP_COLUMN,
    clean_trips,
    cleaning_rules,
)
from tripmart.functions.rules import is_broken
from tripmart.operators.foreign_keys import build_foreign_key_rules
from tripmart.sources.inputs import LOOKUP_TABLES, Inputs
from tripmart.sources.schemas import RAW_TRIPS_SCHEMA, TEXT, struct
from tripmart.sources.scratch import create_local_table, resolve_output_folder
from tripmart.sources.table_folder import Table, TableFolder
from tripmart.warehouse.constraints import (
    FACT_RULES,
    RULES,
    IntegrityError,
    get_violations_by_rule,
    count_violations,
    format_violations,
)
from tripmart.warehouse.dimensions import build_code_dimensions
from tripmart.warehouse.facts import CODE_COLUMNS, with_rejection_reason, with_codes
from tripmart.warehouse.tables import FACT_TRIP

log = logging.getLogger(__name__)

QUARANTINE = Table("quarantine", struct(*RAW_TRIPS_SCHEMA, stage=TEXT, reason=TEXT))


def cleaning_rule_failures(spark: SparkSession, source: str | Inputs) -> DataFrame:
    """Count, per file and cleaning rule, the rows that fail the rule and the rows that fail only that rule."""
    inputs = Inputs.of(spark, source)
    rules = cleaning_rules(inputs.period)
    # Pre-aggregate on a bitmask (one bit per rule) so each file has at most 128 rows before exploding by rule.
    failure_mask = " + ".join(
        f"IF({is_broken(condition)}, {1 << bit}, 0)"
        for bit, condition in enumerate(rules.values())
    )
    return (
        inputs.table("raw_trips")
        .groupBy("source_file", F.expr(f"{failure_mask} AS pattern"))
        .agg(F.count("*").alias("size"))
        .select("*", F.posexplode(F.lit(list(rules))).alias("bit", "rule"))
        .groupBy("source_file", "rule")
        .agg(
            F.expr("sum(size) AS file_rows"),
            F.expr("sum(size * bit_get(pattern, bit)) AS failed_rows"),
            F.expr("sum(IF(pattern = shiftleft(1, bit), size, 0)) AS only_reason_rows"),
        )
    )


def quarantine_trips(
    spark: SparkSession, source: str | Inputs, output_dir: str | None = None
) -> DataFrame:
    """Write every rejected raw row to the quarantine table unchanged, with its failing stage and first failed rule."""
    inputs = Inputs.of(spark, source)
    inputs.require("raw_trips", *LOOKUP_TABLES)
    rules = cleaning_rules(inputs.period)
    # The warehouse validates the cleaned tip, while the quarantine table stores the original value.
    tip_columns = {
        "reported_tip": F.col("tip_amount"),
        "tip_amount": F.expr(FILLED_TIP_SQL),
    }
    trips = inputs.table("raw_trips").withColumns(tip_columns)
    rejected_trips = with_rejection_reason(
        trips, build_code_dimensions(inputs), first=rules
    ).where("reason IS NOT NULL")
    stage = F.when(F.col("reason").isin(list(rules)), "clean").otherwise("load")
    folder = TableFolder(spark, resolve_output_folder(spark, output_dir))
    folder.replace(
        QUARANTINE,
        rejected_trips.withColumns(
            {"tip_amount": F.col("reported_tip"), "stage": stage}
        ),
    )
    return folder.read(QUARANTINE)


def orphan_codes(spark: SparkSession, source: str | Inputs) -> DataFrame:
    """Find zone, payment and vendor codes in clean trips that are missing from the lookups, so they can be added."""
    inputs = Inputs.of(spark, source)
    trips = with_codes(clean_trips(inputs.table("raw_trips"), inputs.period))
    flagged_trips, fk_rules = build_foreign_key_rules(
        trips, FACT_RULES.codes, build_code_dimensions(inputs)
    )
    stack_args = [
        f"'{CODE_COLUMNS[key.column]}', {key.column}, {fk_rules[rule]}"
        for rule, key in FACT_RULES.codes.items()
    ]
    return (
        flagged_trips.where(" OR ".join(map(is_broken, fk_rules.values())))
        .selectExpr(
            PICKUP_COLUMN,
            f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (column_name, code, is_listed)",
        )
        .where(is_broken("is_listed"))
        .groupBy("column_name", "code")
        .agg(
            F.count("*").alias("trip_count"),
            F.min(PICKUP_COLUMN).alias("first_pickup"),
            F.max(PICKUP_COLUMN).alias("last_pickup"),
        )
    )


def validate_warehouse_rules(
    spark: SparkSession, source: str | Inputs, strict: bool = False
) -> DataFrame:
    """Count the clean trips and lookup rows that would violate each integrity rule, before anything is written.

    The result lists the sixteen rules on codes, amounts, IDs and string lengths. Keys, nulls and value ranges are
    also checked. Every violated rule is logged or, if ``strict``, reported by raising ``IntegrityError``.
    """
    inputs = Inputs.of(spark, source)
    trips = with_codes(clean_trips(inputs.table("raw_trips"), inputs.period))
    tables = build_code_dimensions(inputs) | {FACT_TRIP.name: trips}
    # Skip the checks on trip and time IDs, which are only assigned during a load.
    rules = {name: replace(RULES[name], serial=None, links={}) for name in tables}
    report = count_violations(tables, rules)
    counts = report.collect()
    if violations := get_violations_by_rule(counts):
        if strict:
            raise IntegrityError(violations)
        log.warning("Integrity rules broken: %s", format_violations(violations))
    return create_local_table(
        spark,
        [row for row in counts if RULES[row.table_name].is_about_values(row.rule)],
        report.schema,
    )
