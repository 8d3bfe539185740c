"""Test the models on held-out trips and on synthetic cases with known results."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from itertools import product

import numpy as np
import pandas as pd
import pytest

from tests.compare import query_rows, assert_same_rows, to_tuples
from tests.made_up import make_trip
from tripmart import Star
from tripmart.models import demand_clusters, tip_propensity, trip_duration
from tripmart.models.anomalies import (
    SIGNALS,
    fit_baselines,
    detect_anomalous_trips,
    trip_anomaly_scores,
    with_deviations,
)
from tripmart.models.demand_clusters import zone_demand_clusters
from tripmart.models.demand_forecast import zone_demand_forecast
from tripmart.models.tariffs import fare_regression
from tripmart.models.tip_propensity import predict_generous_tips, tip_propensity_model
from tripmart.models.trip_duration import predict_durations, trip_duration_model
from tripmart.sources.scratch import materialize


@pytest.fixture(params=["small_tables", "usual_tables"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def test_duration_model_beats_median_baseline_and_saved_model_reproduces_predictions(
    spark, folder, output
):
    scored_df = trip_duration_model(spark, folder, output)
    rows = to_tuples(scored_df)
    trip_columns = "pickup_date, hour, pickup_location_id, dropoff_location_id, trip_distance, trip_duration"
    assert sorted(row[:-1] for row in rows) == sorted(
        query_rows(folder, f"SELECT {trip_columns} FROM facts WHERE month = 3")
    )

    [(median,)] = query_rows(
        folder, "SELECT median(trip_duration::DOUBLE) FROM facts WHERE month < 3"
    )
    actual, predicted = np.array([row[-2:] for row in rows], dtype=float).T
    assert 1 <= predicted.min() and predicted.max() <= 300
    assert np.abs(actual - predicted).mean() <= 0.6 * np.abs(actual - median).mean()

    saved_model_df = spark.read.parquet(f"{output}/{trip_duration.MODEL_FOLDER}")
    assert_same_rows(
        predict_durations(
            saved_model_df, Star.of(spark, folder).where("month(pickup_date) = 3")
        ),
        scored_df,
    )


def test_tip_model_meets_auc_and_calibration_thresholds(spark, folder, output):
    scored_df = tip_propensity_model(spark, folder, output)
    rows = to_tuples(scored_df)
    trip_columns = "pickup_date, hour, pickup_location_id, dropoff_location_id, service_id, trip_distance"
    card_trips_clause = "FROM facts WHERE month = 3 AND payment_category = 'Electronic'"
    expected = query_rows(
        folder,
        f"SELECT {trip_columns}, 5 * tip_amount >= fare_amount {card_trips_clause}",
    )
    assert sorted(row[:-1] for row in rows) == sorted(expected)

    is_generous = np.array([row[-2] for row in rows])
    probabilities = pd.Series([row[-1] for row in rows])
    roc_auc = (
        probabilities.rank()[is_generous].mean() - (is_generous.sum() + 1) / 2
    ) / (~is_generous).sum()
    assert probabilities.between(0, 1).all()
    assert roc_auc >= 0.65
    assert probabilities.mean() == pytest.approx(is_generous.mean(), abs=0.08)

    saved_model_df = spark.read.parquet(f"{output}/{tip_propensity.MODEL_FOLDER}")
    assert_same_rows(
        predict_generous_tips(
            saved_model_df, Star.of(spark, folder).where("month(pickup_date) = 3")
        ),
        scored_df,
    )


@pytest.mark.parametrize("model", [trip_duration_model, tip_propensity_model])
def test_predictions_are_null_without_training_data(spark, deliver, model):
    assert [
        row[-1]
        for row in to_tuples(model(spark, deliver([make_trip("2024-03-05")] * 2)))
    ] == [None, None]


@pytest.mark.parametrize(
    ("model", "expected"), [(trip_duration_model, 10), (tip_propensity_model, 0)]
)
def test_models_train_on_single_trip_without_label_leakage(
    spark, deliver, model, expected
):
    holdout_trip = make_trip(
        "2024-03-09 03:00",
        minutes=200,
        pulocationid=3,
        dolocationid=4,
        vendorid=2,
        tip_amount=9.0,
    )
    [scored_row] = to_tuples(
        model(spark, deliver([make_trip(tip_amount=0.0), holdout_trip]))
    )
    assert scored_row[-1] == pytest.approx(expected)


def test_fare_regression_recovers_exact_coefficients_and_is_null_for_collinear_features(
    spark, deliver
):
    metered_trips = [
        make_trip(
            minutes=minutes,
            trip_distance=miles,
            fare_amount=3 + 2.5 * miles + 0.5 * minutes,
        )
        for miles, minutes in product([0.1, 1.0, 150.0], [1, 7, 200])
    ]
    collinear_trips = [
        make_trip(minutes=3 + 0.7 * step, trip_distance=0.1 * step, vendorid=2)
        for step in range(1, 30)
    ]
    assert sorted(
        to_tuples(fare_regression(spark, deliver(metered_trips + collinear_trips)))
    ) == [
        (1, 9, 3.0, 2.5, 0.5, 0.0),
        (2, 29, None, None, None, None),
    ]


def test_forecast_covers_every_hour_and_beats_mean_baseline(spark, folder):
    forecast_pdf = zone_demand_forecast(spark, folder).toArrow().to_pandas()
    holdout_filter = "pickup_at >= '2024-03-25'"
    training_counts = dict(
        query_rows(
            folder,
            f"SELECT pickup_location_id, count(*) FROM facts WHERE NOT {holdout_filter} GROUP BY ALL",
        )
    )
    hourly_columns = "pickup_location_id, pickup_date, hour, count(*)"
    holdout_rows = query_rows(
        folder,
        f"SELECT {hourly_columns} FROM facts WHERE {holdout_filter} GROUP BY ALL",
    )
    assert forecast_pdf.pickup_location_id.value_counts().to_dict() == dict.fromkeys(
        training_counts, 168
    )
    nonzero_hours = (
        forecast_pdf[forecast_pdf.actual_trips > 0]
        .drop(columns="forecast_trips")
        .itertuples(index=False, name=None)
    )
    assert sorted(nonzero_hours) == sorted(
        row for row in holdout_rows if row[0] in training_counts
    )

    baseline = forecast_pdf.pickup_location_id.map(training_counts) / 2016
    assert forecast_pdf.forecast_trips.between(0, 1e9).all()
    assert forecast_pdf.forecast_trips.sum() == pytest.approx(
        forecast_pdf.actual_trips.sum(), rel=0.3
    )
    assert (forecast_pdf.forecast_trips - forecast_pdf.actual_trips).abs().sum() <= (
        baseline - forecast_pdf.actual_trips
    ).abs().sum()


def test_forecast_beats_mean_baseline_by_wide_margin_on_large_dataset(
    spark, large_tables
):
    forecast_pdf = zone_demand_forecast(spark, large_tables).toArrow().to_pandas()
    training_filter = "pickup_at < '2024-03-25'"
    training_counts = query_rows(
        large_tables,
        f"SELECT pickup_location_id, count(*) FROM facts WHERE {training_filter} GROUP BY 1",
    )
    baseline_error = (
        (
            forecast_pdf.pickup_location_id.map(dict(training_counts)) / 2016
            - forecast_pdf.actual_trips
        )
        .abs()
        .sum()
    )
    assert (
        forecast_pdf.forecast_trips - forecast_pdf.actual_trips
    ).abs().sum() <= 0.8 * baseline_error


def test_forecast_captures_weekly_seasonality_without_holdout_leakage(spark, deliver):
    monday_trips = [
        make_trip(datetime(2024, 1, 1, 8) + timedelta(weeks=week)) for week in range(12)
    ] * 3
    forecast_df = zone_demand_forecast(
        spark, deliver(monday_trips + [make_trip("2024-03-26 09:00")] * 50)
    )
    assert to_tuples(forecast_df.where("forecast_trips > 0")) == [
        (1, date(2024, 3, 25), 8, 0, 3)
    ]


def best_kmeans_cost(profiles: np.ndarray, num_restarts: int = 200) -> float:
    rng = np.random.default_rng(0)
    costs = []
    for _ in range(num_restarts):
        centroids = profiles[rng.choice(len(profiles), 4, replace=False)]
        for _ in range(25):
            squared_distances = ((profiles[:, None] - centroids) ** 2).sum(axis=2)
            labels = squared_distances.argmin(axis=1)
            centroids = np.array(
                [profiles[labels == cluster].mean(axis=0) for cluster in set(labels)]
            )
        costs.append(squared_distances.min(axis=1).sum())
    return min(costs)


def test_clustering_converges_to_near_optimal_cost(spark, folder):
    hourly_counts = query_rows(
        folder,
        "SELECT pickup_location_id, day_type || hour, count(*) FROM facts GROUP BY ALL",
    )
    counts_pdf = (
        pd.DataFrame(hourly_counts).pivot(index=0, columns=1, values=2).fillna(0)
    )
    counts_pdf = counts_pdf[counts_pdf.sum(axis=1) >= 20]
    profiles = counts_pdf.div(counts_pdf.sum(axis=1), axis=0).to_numpy()

    zone_ids, trip_counts, labels, distances = map(
        np.array, zip(*sorted(to_tuples(zone_demand_clusters(spark, folder))))
    )
    assert (list(zone_ids), list(trip_counts)) == (
        list(counts_pdf.index),
        list(counts_pdf.sum(axis=1)),
    )
    clusters = sorted(set(labels))
    assert len(clusters) == 4 and clusters == [
        zone_ids[labels == cluster].min() for cluster in clusters
    ]
    centroids = np.array(
        [profiles[labels == cluster].mean(axis=0) for cluster in clusters]
    )
    centroid_distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assert distances == pytest.approx(
        centroid_distances[range(len(zone_ids)), np.searchsorted(clusters, labels)]
    )
    assert (distances <= centroid_distances.min(axis=1) + 1e-6).all()
    assert (distances**2).sum() <= 1.15 * best_kmeans_cost(profiles)


def test_clustering_raises_when_not_converged(spark, usual_tables, monkeypatch):
    monkeypatch.setattr(demand_clusters, "MAX_STEPS", 1)
    with pytest.raises(RuntimeError, match="has not converged"):
        zone_demand_clusters(spark, usual_tables)


def test_each_distinct_profile_gets_own_cluster_when_fewer_than_k(spark, deliver):
    trips = (
        [make_trip(pulocationid=2)] * 20
        + [make_trip(pulocationid=3)] * 40
        + [make_trip("2024-01-13 12:00", pulocationid=4)] * 20
    )
    rows = sorted(
        to_tuples(
            zone_demand_clusters(
                spark, deliver(trips + [make_trip(pulocationid=1)] * 19)
            )
        )
    )
    assert rows == [(2, 20, 2, 0.0), (3, 40, 2, 0.0), (4, 20, 4, 0.0)]


def test_injected_anomalies_are_detected_with_expected_reason(spark, deliver):
    rng = random.Random(0)

    def make_priced_trip(
        miles: float, minutes: float, fare: float, tip: float, extras: float = 1
    ) -> dict:
        amounts = {
            "fare_amount": fare,
            "tip_amount": tip,
            "total_amount": fare + tip + extras,
        }
        return make_trip(minutes=minutes, trip_distance=miles, **amounts)

    normal_trips = [
        make_priced_trip(
            rng.uniform(2.1, 2.5), rng.uniform(9, 13), rng.uniform(11, 13), 2
        )
        for _ in range(300)
    ]
    anomalous_trips = [
        make_priced_trip(2.3, 11, 400, 60),
        make_priced_trip(2.3, 11, 12, 90),
        make_priced_trip(2.3, 11, 12, 90),
        make_priced_trip(2.3, 11, 12, 2, extras=30),
    ]
    anomalies_df = trip_anomaly_scores(spark, deliver(normal_trips + anomalous_trips))
    assert to_tuples(anomalies_df.select("anomaly_rank", "main_reason", "copies")) == [
        (1, "high_fare_for_ride", 1),
        (2, "high_tip_for_fare", 2),
        (3, "high_total_for_charges", 1),
    ]


def test_trip_without_peer_group_is_scored_on_all_signals_and_scores_are_threshold_independent(
    spark, usual_tables, deliver
):
    star = Star.of(spark, usual_tables)
    baselines_df = materialize(fit_baselines(star))
    assert (
        with_deviations(star, baselines_df).dropna(subset=list(SIGNALS)).count()
        == star.trips.count()
    )
    outlier_star = Star.of(
        spark,
        deliver(
            [
                make_trip(
                    minutes=280, trip_distance=90.0, fare_amount=5.0, total_amount=8.0
                )
            ]
        ),
    )
    assert (
        "low_fare_for_ride"
        in detect_anomalous_trips(outlier_star, baselines_df, 6.0).first().all_reasons
    )
    assert_same_rows(
        detect_anomalous_trips(star, baselines_df, 1.0).where("score >= 6"),
        detect_anomalous_trips(star, baselines_df, 6.0),
    )


def test_anomalies_are_rare_and_include_all_speed_outliers(spark, usual_tables):
    anomalies_df = trip_anomaly_scores(spark, usual_tables)
    speed_outlier_filter = "trip_duration > 60 AND trip_distance < 3 OR 60 * trip_distance > 100 * trip_duration"
    [(total_count, expected_count)] = query_rows(
        usual_tables,
        f"SELECT count(*), count(*) FILTER ({speed_outlier_filter}) FROM facts",
    )
    assert anomalies_df.count() <= 0.02 * total_count
    assert anomalies_df.where(speed_outlier_filter).count() == expected_count > 0


@pytest.mark.parametrize(
    "model",
    [
        trip_duration_model,
        tip_propensity_model,
        zone_demand_forecast,
        zone_demand_clusters,
        trip_anomaly_scores,
    ],
)
def test_models_handle_empty_and_edge_case_inputs(
    spark, empty_tables, awkward_tables, model
):
    assert model(spark, empty_tables).isEmpty()
    rows = to_tuples(model(spark, awkward_tables))
    assert rows and not any(value in (None, "NaN") for row in rows for value in row)
