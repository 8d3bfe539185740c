"""Integrity constraints for the star schema. Parquet does not enforce them, so every load counts violations."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tripmart.cleaning.rules import MAX_MINUTES, MAX_RIDERS, MIN_MINUTES, MIN_RIDERS
from tripmart.functions.rules import Rules, is_broken
from tripmart.operators.foreign_keys import ForeignKey, build_foreign_key_rules
from tripmart.warehouse.tables import STAR_TABLES, star_columns

log = logging.getLogger(__name__)

# Maximum string lengths guaranteed to downstream consumers, in code points.
MAX_ZONE_LENGTH = 120
MAX_BOROUGH_LENGTH = 80
MAX_CITY_LENGTH = 80
MAX_VENDOR_LENGTH = 80
MAX_LABEL_LENGTH = 40


class IntegrityError(ValueError):
    """Raised when integrity rules are violated. Lists each violated rule with its row count."""

    def __init__(self, violations: Mapping[str, int]) -> None:
        super().__init__(f"Integrity rules broken: {format_violations(violations)}")
        self.violations = dict(violations)


@dataclass(frozen=True)
class TableRules:
    """Integrity rules for one table.

    Structural rules hold for any table built from valid lookups. Without them, joins would drop or duplicate trips:

    * ``keys``: unique keys, each a set of columns;
    * ``serial``: a sequential primary key generated by the load, used instead of ``keys``;
    * ``shape``: row-level check constraints;
    * ``links``: foreign keys populated by the load.

    Value rules can be violated by the source data:

    * ``codes``: foreign keys reported by the meters;
    * ``limits``: row-level check constraints.
    """

    keys: Mapping[str, tuple[str, ...]] = field(default_factory=dict)
    serial: str | None = None
    shape: Rules = field(default_factory=dict)
    links: Mapping[str, ForeignKey] = field(default_factory=dict)
    codes: Mapping[str, ForeignKey] = field(default_factory=dict)
    limits: Rules = field(default_factory=dict)

    def is_about_values(self, rule: str) -> bool:
        """Return whether the rule checks source values, as opposed to lookup keys or the correctness of a load."""
        return rule in self.codes or rule in self.limits


def _not_null_predicate(columns: Iterable[str]) -> str:
    return " AND ".join(f"{column} IS NOT NULL" for column in columns)


LOCATION_RULES = TableRules(
    keys={"primary_key": ("location_id",)},
    shape={
        "not_null": _not_null_predicate(
            star_columns(STAR_TABLES["dim_pickup_location"])
        ),
        "city_length": f"city IS NULL OR length(city) <= {MAX_CITY_LENGTH}",
    },
    limits={
        "id_positive": "location_id > 0",
        "zone_length": f"length(zone) <= {MAX_ZONE_LENGTH}",
        "borough_length": f"length(borough) <= {MAX_BOROUGH_LENGTH}",
    },
)

FACT_RULES = TableRules(
    serial="trip_id",
    shape={
        "not_null": _not_null_predicate(
            ["fare_amount", "tip_amount", "total_amount", "trip_distance"]
        ),
        "passenger_range": f"passenger_count BETWEEN {MIN_RIDERS} AND {MAX_RIDERS}",
        "duration_range": f"trip_duration BETWEEN {MIN_MINUTES} AND {MAX_MINUTES}",
    },
    links={"time_fk": ForeignKey("time_id", "dim_time", "time_id")},
    codes={
        "pickup_location_fk": ForeignKey(
            "pickup_location_id", "dim_pickup_location", "location_id"
        ),
        "dropoff_location_fk": ForeignKey(
            "dropoff_location_id", "dim_dropoff_location", "location_id"
        ),
        "payment_fk": ForeignKey("payment_id", "dim_payment", "payment_id"),
        "service_fk": ForeignKey("service_id", "dim_service", "service_id"),
    },
    # Thresholds are at rounding midpoints, so the checks give the same result before and after rounding to DECIMAL(10, 2).
    limits={
        "fare_positive": "fare_amount >= 0.005",
        "total_positive": "total_amount >= 0.005",
        "distance_positive": "trip_distance >= 0.005",
        "amount_range": "abs(tip_amount) < 99999999.995 AND total_amount < 99999999.995",
    },
)

RULES = {
    "dim_payment": TableRules(
        keys={"primary_key": ("payment_id",)},
        shape={
            "not_null": _not_null_predicate(star_columns(STAR_TABLES["dim_payment"]))
        },
        limits={
            "text_length": f"greatest(length(payment_type), length(payment_category)) <= {MAX_LABEL_LENGTH}"
        },
    ),
    "dim_service": TableRules(
        keys={"primary_key": ("service_id",), "unique_vendor": ("vendor_id",)},
        shape={
            "not_null": _not_null_predicate(star_columns(STAR_TABLES["dim_service"]))
        },
        limits={
            "text_length": f"length(vendor_name) <= {MAX_VENDOR_LENGTH} AND length(service_type) <= {MAX_LABEL_LENGTH}"
        },
    ),
    "dim_pickup_location": LOCATION_RULES,
    "dim_dropoff_location": LOCATION_RULES,
    "dim_time": TableRules(
        keys={"primary_key": ("time_id",), "unique_hour": ("pickup_date", "hour")},
        shape={
            "not_null": _not_null_predicate(star_columns(STAR_TABLES["dim_time"])),
            "calendar_range": (
                "year BETWEEN 2000 AND 2100 AND quarter BETWEEN 1 AND 4 AND month BETWEEN 1 AND 12"
                " AND day BETWEEN 1 AND 31 AND hour BETWEEN 0 AND 23 AND day_of_week BETWEEN 1 AND 7"
            ),
        },
    ),
    "fact_trip": FACT_RULES,
}


def count_violations(
    tables: Mapping[str, DataFrame], rules: Mapping[str, TableRules] | None = None
) -> DataFrame:
    """Return one row per rule, with columns ``table_name``, ``rule``, ``checked_rows`` and ``violations``.

    ``rules`` maps the tables to check to their rules; by default, every table is checked against ``RULES``. All
    row-level rules of a table are evaluated in a single scan. For a unique key, each duplicate after the first
    occurrence counts as a violation.
    """
    reports = []
    for name, table_rules in (rules or {name: RULES[name] for name in tables}).items():
        df, fk_rules = build_foreign_key_rules(
            tables[name], {**table_rules.links, **table_rules.codes}, tables
        )
        row_rules = {**fk_rules, **table_rules.limits, **table_rules.shape}
        count_exprs = {
            rule: f"count_if({is_broken(condition)})"
            for rule, condition in row_rules.items()
        }
        if table_rules.serial:
            totals = _with_duplicate_serial_count(df, table_rules.serial, count_exprs)
        else:
            for rule, columns in table_rules.keys.items():
                count_exprs[rule] = (
                    f"count(*) - count(DISTINCT struct({', '.join(columns)}))"
                )
            totals = df.selectExpr(
                "count(*) AS checked_rows", _counts_map_expr(count_exprs)
            )
        reports.append(
            totals.select(F.lit(name).alias("table_name"), "checked_rows", "counts")
        )
    return (
        reduce(DataFrame.union, reports)
        .selectExpr(
            "table_name", "checked_rows", "explode(counts) AS (rule, violations)"
        )
        .select("table_name", "rule", "checked_rows", "violations")
    )


def check_tables(
    tables: Mapping[str, DataFrame], names: Iterable[str], strict: bool
) -> dict[str, int]:
    """Raise ``IntegrityError`` if a table in ``names`` violates a rule. Unless ``strict``, value rules only warn.

    The other tables are used to resolve foreign keys. Returns the row count of each checked table.
    """
    results = count_violations(tables, {name: RULES[name] for name in names}).collect()
    violations = get_violations_by_rule(results)
    if get_violations_by_rule(
        row
        for row in results
        if strict or not RULES[row.table_name].is_about_values(row.rule)
    ):
        raise IntegrityError(violations)
    if violations:
        log.warning("Integrity rules broken: %s", format_violations(violations))
    return {row.table_name: row.checked_rows for row in results}


def get_violations_by_rule(results: Iterable[Row]) -> dict[str, int]:
    """Return the violation count for each violated rule, given the rows from ``count_violations``."""
    return {
        f"{row.table_name}.{row.rule}": row.violations
        for row in results
        if row.violations
    }


def format_violations(violations: Mapping[str, int]) -> str:
    return ", ".join(
        f"{rule} ({row_count} rows)" for rule, row_count in sorted(violations.items())
    )


def _counts_map_expr(count_exprs: Mapping[str, str]) -> str:
    entries = ", ".join(f"'{rule}', {expr}" for rule, expr in count_exprs.items())
    return f"map({entries}) AS counts"


def _with_duplicate_serial_count(
    df: DataFrame, key_column: str, count_exprs: Mapping[str, str]
) -> DataFrame:
    """Aggregate ``count_exprs`` along with the number of duplicates in a sequential primary key.

    Sequential ids are dense, so exact bitmaps can be shuffled instead of the ids. Each bitmap is a single BIGINT,
    which lets Spark use hash aggregation. Wider bitmaps would force a sort-based aggregation over all rows.
    """
    bitmap_expr = f"coalesce(bit_or(shiftleft(1L, int({key_column} & 63))), 0L)"
    count_exprs = {**count_exprs, "primary_key": f"count(*) - bit_count({bitmap_expr})"}
    bucket_counts = df.groupBy(F.shiftright(key_column, 6)).agg(
        F.expr("count(*) AS size"),
        *(F.expr(expr).alias(rule) for rule, expr in count_exprs.items()),
    )
    sum_exprs = {rule: f"coalesce(sum({rule}), 0)" for rule in count_exprs}
    return bucket_counts.selectExpr(
        "coalesce(sum(size), 0) AS checked_rows", _counts_map_expr(sum_exprs)
    )
