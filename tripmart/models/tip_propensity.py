"""Predict which trips receive a generous tip."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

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

MODEL_FOLDER = "models/tip_propensity"

CATEGORICAL_FEATURES = ("borough", "dropoff_borough", "hour", "day_type", "service_id")

PRIOR_TRIPS = 1

# Meters only record tips paid by card.
IS_CARD_PAYMENT = "payment_category = 'Electronic'"

IS_GENEROUS_TIP = "5 * tip_cents >= fare_cents"


def tip_propensity_model(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    cutoff: date | None = None,
) -> DataFrame:
    """Train a tip classifier on card-paid trips before ``cutoff``, save it, and score the held-out trips.

    The model is a logistic regression on boroughs, time of week, vendor and distance. It predicts whether the tip
    is at least 20% of the fare.
    """
    train, holdout = split_by_date(Star.of(spark, source), cutoff)
    training_cells = aggregate_training_cells(
        _build_card_trip_features(train),
        [*CATEGORICAL_FEATURES, "generous"],
        label="IF(generous, 1, 0)",
    )
    effects = fit_effects(
        training_cells,
        DISTANCE_FEATURES,
        CATEGORICAL_FEATURES,
        LogisticRegression(tol=1e-4),
        PRIOR_TRIPS,
    )
    return predict_generous_tips(
        write_table(
            effects, join(resolve_output_folder(spark, output_dir), MODEL_FOLDER)
        ),
        holdout,
    )


def predict_generous_tips(model: DataFrame, star: Star) -> DataFrame:
    """Score card-paid trips with the ``probability`` of a generous tip, using a saved effects table."""
    trips = with_summed_effects(
        _build_card_trip_features(star), model, CATEGORICAL_FEATURES
    )
    probability = F.expr("1 / (1 + exp(-summed_effects))")
    return trips.withColumns(decimal_measures()).select(
        "pickup_date",
        "hour",
        *ROUTE,
        "service_id",
        "trip_distance",
        "generous",
        probability.alias("probability"),
    )


def _build_card_trip_features(star: Star) -> DataFrame:
    return build_trip_features(
        star.where_named("payment_id", IS_CARD_PAYMENT).with_column(
            "generous", IS_GENEROUS_TIP
        )
    )
