"""Predict trip duration."""

from __future__ import annotations

from datetime import date

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.cleaning.rules import MAX_MINUTES, MIN_MINUTES
from tripmart.models.effects import fit_effects, with_summed_effects
from tripmart.models.training import (
    DISTANCE_FEATURES,
    split_by_date,
    aggregate_training_cells,
    build_trip_features,
)
from tripmart.sources.files import join
from tripmart.sources.scratch import resolve_output_folder, write_table
from tripmart.warehouse.facts import decimal_measures
from tripmart.warehouse.star import ROUTE, Source, Star

MODEL_FOLDER = "models/trip_duration"

CATEGORICAL_FEATURES = (*ROUTE, "boroughs", "hour_and_day_type")

PRIOR_TRIPS = 5


def trip_duration_model(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    cutoff: date | None = None,
) -> DataFrame:
    """Train a duration model on trips before ``cutoff``, save it, and score the held-out trips.

    The model is a ridge regression on log duration, so each zone, borough pair and hour acts as a multiplier on the
    distance-based estimate, and outliers from meters left running have little influence.
    """
    train, holdout = split_by_date(Star.of(spark, source), cutoff)
    training_cells = aggregate_training_cells(
        build_trip_features(train), CATEGORICAL_FEATURES, label="ln(centiminutes / 100)"
    )
    effects = fit_effects(
        training_cells,
        DISTANCE_FEATURES,
        CATEGORICAL_FEATURES,
        LinearRegression(),
        PRIOR_TRIPS,
    )
    return predict_durations(
        write_table(
            effects, join(resolve_output_folder(spark, output_dir), MODEL_FOLDER)
        ),
        holdout,
    )


def predict_durations(model: DataFrame, star: Star) -> DataFrame:
    """Add ``predicted_minutes`` to the facts using a saved effects table. An empty table yields null predictions."""
    trips = with_summed_effects(build_trip_features(star), model, CATEGORICAL_FEATURES)
    clamped_minutes = F.expr(
        f"least(greatest(exp(summed_effects), {MIN_MINUTES}), {MAX_MINUTES})"
    )
    predicted_minutes = F.when(F.isnotnull("summed_effects"), clamped_minutes)
    return trips.withColumns(decimal_measures()).select(
        "pickup_date",
        "hour",
        *ROUTE,
        "trip_distance",
        "trip_duration",
        predicted_minutes.alias("predicted_minutes"),
    )
