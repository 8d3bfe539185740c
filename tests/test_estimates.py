"""Check that approximate aggregates and samples stay within their stated error bounds of the exact results."""

from __future__ import annotations

import random
from bisect import bisect_left, bisect_right
from collections import Counter
from math import ceil, sqrt
from statistics import fmean

import pytest

from tests.compare import query_rows, assert_same_rows, to_tuples
from tests.made_up import make_trip
from tripmart.analytics.estimates import (
    approx_distinct_routes,
    approx_frequent_routes,
    approx_measure_quantiles,
    estimate_routes_from_sketches,
)
from tripmart.exports.trips import stratified_trip_sample
from tripmart.operators import sampling

ROUTE_KEYS = "pickup_location_id, dropoff_location_id"


@pytest.fixture(params=["usual_tables", "awkward_tables", "empty_tables"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def test_distinct_route_estimates_are_within_tolerance_and_match_stored_sketches(
    spark, folder, output
):
    grouping = "FROM facts GROUP BY borough, ROLLUP (month, pickup_date)"
    exact = query_rows(
        folder,
        f"SELECT borough, month, pickup_date, count(*), count(DISTINCT ({ROUTE_KEYS})) {grouping}",
    )
    result_df = approx_distinct_routes(spark, folder, output)
    estimates = {row[:3]: row[3:] for row in to_tuples(result_df)}
    assert len(estimates) == len(exact)
    for borough, month, day, trip_count, route_count in exact:
        level = "day" if day else "month" if month else "total"
        assert estimates[borough, month, day] == (
            level,
            trip_count,
            pytest.approx(route_count, rel=0.05, abs=2),
        )
    assert_same_rows(
        estimate_routes_from_sketches(spark.read.parquet(f"{output}/route_sketches")),
        result_df,
    )


def test_quantiles_are_observed_values_within_rank_tolerance(spark, folder):
    unpivoted = "facts UNPIVOT (value FOR measure IN (fare_amount, total_amount, trip_distance, trip_duration))"
    groups = query_rows(
        folder,
        f"SELECT borough, month, measure, list_sort(list(value)) FROM {unpivoted} GROUP BY ALL",
    )
    values_by_key = {row[:3]: row[3] for row in groups}
    actual = to_tuples(approx_measure_quantiles(spark, folder))
    assert sorted(row[:4] for row in actual) == sorted(
        (*key, pct) for key in values_by_key for pct in (50, 90, 99)
    )
    for *key, percentile, size, estimate in actual:
        values = values_by_key[tuple(key)]
        min_rank = bisect_left(values, estimate) + 1
        max_rank = bisect_right(values, estimate)
        tolerance = 0.002 * size + 1
        assert size == len(values) and min_rank <= max_rank
        assert min_rank - tolerance <= size * percentile / 100 <= max_rank + tolerance


def test_frequent_routes_are_exactly_those_meeting_min_support(spark, folder):
    routes = query_rows(
        folder,
        f"SELECT {ROUTE_KEYS}, count(*), (SELECT count(*) FROM facts) FROM facts GROUP BY 1, 2",
    )
    expected = [route for route in routes if route[2] >= 0.0025 * route[3]]
    assert sorted(to_tuples(approx_frequent_routes(spark, folder))) == sorted(expected)


def test_sample_is_subset_of_facts_with_exact_stratum_sizes(spark, folder, output):
    sample_df = stratified_trip_sample(spark, folder, output)
    sample_rows = to_tuples(sample_df)
    facts = query_rows(folder, f"SELECT {', '.join(sample_df.columns[:-2])} FROM facts")
    assert not Counter(row[:-2] for row in sample_rows) - Counter(facts)
    strata_sql = "SELECT borough, month, count(*), avg(trip_duration), stddev_pop(trip_duration) FROM facts GROUP BY ALL"
    for borough, month, size, mean, stddev in query_rows(folder, strata_sql):
        quota, stratum_rows = ceil(size / 100), [
            row for row in sample_rows if row[:2] == (borough, month)
        ]
        assert [row[-2:] for row in stratum_rows] == [(size, size / quota)] * quota
        assert quota < 30 or abs(
            fmean(row[-3] for row in stratum_rows) - mean
        ) <= 5 * stddev / sqrt(quota)
    assert_same_rows(spark.read.parquet(f"{output}/trip_sample"), sample_df)


def test_sample_depends_on_seed_but_not_row_order(spark, deliver):
    trips = [make_trip(minutes=1 + i % 250) for i in range(1000)]
    baseline = sorted(to_tuples(stratified_trip_sample(spark, deliver(trips), seed=7)))
    random.Random(0).shuffle(trips)
    assert (
        sorted(to_tuples(stratified_trip_sample(spark, deliver(trips), seed=7)))
        == baseline
    )
    assert (
        sorted(to_tuples(stratified_trip_sample(spark, deliver(trips), seed=8)))
        != baseline
    )


def test_duplicates_are_sampled_independently_regardless_of_partitioning(
    spark, monkeypatch
):
    df = spark.range(30_000).selectExpr(
        "id % 10 AS stratum", "IF(id < 10000, -1, id) AS value"
    )
    sample = sorted(
        to_tuples(sampling.stratified_sample(df, ["stratum"], one_in=10, seed=1))
    )
    assert len(sample) == 3000
    assert sum(value == -1 for _, value, *_ in sample) == pytest.approx(1000, abs=100)

    monkeypatch.setattr(sampling, "ROWS_PER_PIECE", 64)
    monkeypatch.setattr(sampling, "FIRST_MARGIN", 0.0)
    assert (
        sorted(
            to_tuples(sampling.stratified_sample(df, ["stratum"], one_in=10, seed=1))
        )
        == sample
    )
