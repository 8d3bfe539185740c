"""Detect trips that pass the fixed cleaning rules but are outliers within their peer group."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.operators.quantiles import compute_quantiles
from tripmart.operators.running_totals import with_range_slice, with_running_total
from tripmart.operators.sizing import broadcast_if_small
from tripmart.sources.files import join
from tripmart.sources.scratch import materialize, resolve_output_folder, write_table
from tripmart.warehouse.facts import (
    CODE_COLUMNS,
    HUNDREDTHS_COLUMNS,
    MEASURES,
    decimal_measures,
)
from tripmart.warehouse.star import ROUTE, Source, Star

MODEL_FOLDER = "models/trip_norms"

TRIP_COLUMNS = (
    "pickup_at",
    *CODE_COLUMNS,
    *HUNDREDTHS_COLUMNS.values(),
    "passenger_count",
)

# Smaller groups give unreliable baselines, so their trips fall back to the next broader peer group.
MIN_PEERS = 20

# Signals that deviate at least this much are listed in ``all_reasons``. The score includes every signal.
SIGNAL_DEVIATION_THRESHOLD = 3.0

# The 10th and the 90th percentile of a normal distribution lie this many standard deviations from its median.
DECILE_Z_SCORE = 1.2816


@dataclass(frozen=True)
class PeerComparison:
    """A positive metric and the grouping expressions that define a trip's peer group for it.

    The metric is compared on a log scale: ``level`` is 100 times its natural log, so one unit is about one percent.
    """

    quantity: str
    peers_share: tuple[str, ...] = ()

    @property
    def level(self) -> str:
        return f"rint(100 * ln({self.quantity}))"

    @property
    def peer_group(self) -> str:
        return f"xxhash64({', '.join([repr(self.description), *self.peers_share])})"

    @property
    def description(self) -> str:
        return f"{self.quantity} by {', '.join(self.peers_share) or 'all trips'}"


@dataclass(frozen=True)
class Signal:
    """Comparisons ordered from the narrowest peer group to all trips. A trip uses the first with enough peers.

    ``min_spread`` is a floor on the spread, so that small differences do not look extreme in groups with near-zero
    variance, such as flat fares.
    """

    comparisons: tuple[PeerComparison, ...]
    min_spread: int


def _log_bucket_expr(measure: str, buckets_per_doubling: int) -> str:
    return f"floor({buckets_per_doubling} * log2({measure}))"


def _build_fallback_comparisons(
    quantity: str, *groupings: tuple[str, ...]
) -> tuple[PeerComparison, ...]:
    return tuple(
        PeerComparison(quantity, group_keys) for group_keys in (*groupings, ())
    )


_FARE_AND_TIP = "greatest(fare_cents + tip_cents, 1)"
_DURATION_COMPARISON = PeerComparison(
    "centiminutes", (_log_bucket_expr("centimiles", 3),)
)
_FARE_COMPARISON = PeerComparison(
    "fare_cents",
    (_log_bucket_expr("centimiles", 2), _log_bucket_expr("centiminutes", 1)),
)

SIGNALS = {
    "distance_for_route": Signal(
        _build_fallback_comparisons(
            "centimiles", ROUTE, ("borough", "dropoff_borough")
        ),
        15,
    ),
    "duration_for_distance": Signal(
        (
            _DURATION_COMPARISON,
            *_build_fallback_comparisons("centiminutes / centimiles"),
        ),
        15,
    ),
    "speed_for_time": Signal(
        _build_fallback_comparisons(
            "centimiles / centiminutes", ("borough", "is_weekend", "hour DIV 3")
        ),
        15,
    ),
    "fare_for_ride": Signal(
        (
            _FARE_COMPARISON,
            *_build_fallback_comparisons(
                "fare_cents / centimiles", (_log_bucket_expr("centimiles", 1),)
            ),
        ),
        10,
    ),
    "tip_for_fare": Signal(
        _build_fallback_comparisons(f"{_FARE_AND_TIP} / fare_cents", ("payment_id",)), 8
    ),
    "total_for_charges": Signal(
        _build_fallback_comparisons(
            f"total_cents / {_FARE_AND_TIP}", (_log_bucket_expr("fare_cents", 1),)
        ),
        8,
    ),
}


def trip_anomaly_scores(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    min_score: float = 6.0,
) -> DataFrame:
    """Fit and save peer group baselines, then rank the trips that score at least ``min_score``.

    Each signal, such as the tip relative to the fare, is a robust z-score against the trip's peer group. The score
    is the Euclidean norm of all six, and ``main_reason`` names the largest to support manual review. Duplicate
    trips are collapsed into one row, with their count in ``copies``.
    """
    star = Star.of(spark, source)
    baselines_df = write_table(
        fit_baselines(star),
        join(resolve_output_folder(spark, output_dir), MODEL_FOLDER),
    )
    anomalies_df = materialize(
        detect_anomalous_trips(star, baselines_df, min_score)
    ).withColumn("falling", -F.col("score"))
    sort_columns = ["falling", *TRIP_COLUMNS]
    ranked_df = with_running_total(
        with_range_slice(anomalies_df, [], sort_columns), [], sort_columns, "1"
    ).withColumns(decimal_measures())
    return ranked_df.selectExpr(
        "running_total AS anomaly_rank",
        "score",
        "main_reason",
        "all_reasons",
        "pickup_at",
        *CODE_COLUMNS,
        *MEASURES,
        "copies",
    ).orderBy("anomaly_rank")


def fit_baselines(star: Star) -> DataFrame:
    """Compute each peer group's median level (``usual``) and ``low`` and ``high`` deciles, all robust to outliers."""
    level_exprs = [
        f"({comparison.peer_group} AS peer_group, {MIN_PEERS if comparison.peers_share else 1} AS needed, {comparison.level} AS level)"
        for signal in SIGNALS.values()
        for comparison in signal.comparisons
    ]
    levels_df = star.named(star.trips, *ROUTE).selectExpr(
        f"inline(array({', '.join(level_exprs)}))"
    )
    baselines_df = compute_quantiles(
        levels_df,
        ["peer_group", "needed"],
        "level",
        {"low": 10, "usual": 50, "high": 90},
    )
    return baselines_df.where("row_count >= needed").select(
        "peer_group", "low", "usual", "high"
    )


def detect_anomalous_trips(
    star: Star, baselines_df: DataFrame, min_score: float
) -> DataFrame:
    """Score any fact table against stored baselines. Scoring is row-wise, so only the flagged trips are shuffled."""
    sum_of_squares_expr = " + ".join(f"pow({name}, 2)" for name in SIGNALS)
    reason_structs = ", ".join(
        f"(abs({name}) AS size, IF({name} < 0, 'low_{name}', 'high_{name}') AS text)"
        for name in SIGNALS
    )
    reported_reasons_expr = f"filter(reasons, reason -> reason.size >= {SIGNAL_DEVIATION_THRESHOLD} OR reason = array_max(reasons))"
    return (
        with_deviations(star, baselines_df)
        .withColumn("score", F.expr(f"sqrt({sum_of_squares_expr})"))
        .where(F.col("score") >= min_score)
        .groupBy(*TRIP_COLUMNS, "score", *SIGNALS)
        .agg(F.count("*").alias("copies"))
        .withColumn("reasons", F.expr(f"array({reason_structs})"))
        .selectExpr(
            *TRIP_COLUMNS,
            "copies",
            "score",
            "array_max(reasons).text AS main_reason",
            f"array_join(sort_array({reported_reasons_expr}.text), ', ') AS all_reasons",
        )
    )


def with_deviations(star: Star, baselines_df: DataFrame) -> DataFrame:
    """Return the trips with one column per signal, holding the signed robust z-score against the peer group."""
    trips_df, baselines_df = star.named(star.trips, *ROUTE), broadcast_if_small(
        baselines_df
    )
    deviation_exprs = []
    for name, signal in SIGNALS.items():
        fallback_exprs = []
        for fallback_index, comparison in enumerate(signal.comparisons):
            group_col, low_col, median_col, high_col = (
                f"{name}_{fallback_index}_{column}" for column in baselines_df.columns
            )
            join_condition = F.col(group_col) == F.expr(comparison.peer_group)
            trips_df = trips_df.join(
                baselines_df.toDF(group_col, low_col, median_col, high_col),
                join_condition,
                "left",
            )
            spread_expr = f"IF({comparison.level} < {median_col}, {median_col} - {low_col}, {high_col} - {median_col}) / {DECILE_Z_SCORE}"
            fallback_exprs.append(
                f"({comparison.level} - {median_col}) / greatest({spread_expr}, {signal.min_spread})"
            )
        deviation_exprs.append(f"coalesce({', '.join(fallback_exprs)}) AS {name}")
    return trips_df.selectExpr(*TRIP_COLUMNS, *deviation_exprs)
