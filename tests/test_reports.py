"""Worked examples of the reports and audits, small enough to check by hand."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal
from math import nan

from tests.compare import to_tuples
from tests.made_up import make_trip
from tripmart import Inputs, Period
from tripmart.analytics import standard
from tripmart.analytics.demand import demand_spikes, trips_in_progress
from tripmart.analytics.distributions import route_trimmed_duration
from tripmart.analytics.hierarchies import calendar_rollup
from tripmart.analytics.trends import borough_revenue_as_of, zone_daily_trend
from tripmart.quality.deliveries import hour_coverage_gaps, reissue_differences
from tripmart.quality.drift import vendor_measure_drift
from tripmart.quality.revenue import match_fare_reversals, net_monthly_revenue

NEW_YEAR_PERIOD = Period.parse("2025-12-22/2026-01-07")


def test_distance_is_bucketed_after_rounding(spark, deliver):
    input_dir = deliver(
        [make_trip(trip_distance=miles) for miles in (0.994, 0.995, 2.999, 10.0)]
    )
    assert [
        row[0] for row in to_tuples(standard.length_by_payment(spark, input_dir))
    ] == [
        "0-1 mi",
        "1-3 mi",
        "3-5 mi",
        "10+ mi",
    ]


def test_tip_ranking_uses_mean_of_ratios_and_ties_equal_means(spark, deliver):
    card_trips = [
        make_trip(fare_amount=6.0, tip_amount=1.0),
        make_trip(fare_amount=20.0, tip_amount=10.0),
    ]
    cash_trips = [make_trip(payment_type=2, fare_amount=3.0, tip_amount=1.0)]
    ranking = standard.tip_ranking(spark, deliver(card_trips + cash_trips))
    assert [row[-2:] for row in to_tuples(ranking)] == [(Decimal("33.33"), 1)] * 2


def test_top_ten_zones_share_ranks_and_break_cutoff_ties_by_name(spark, deliver):
    zones = [
        (location_id, "North", name)
        for location_id, name in enumerate("lkjihgfedcbZ", 1)
    ]
    trips = [
        make_trip(pulocationid=location_id) for location_id in [1, 2, *range(1, 13)]
    ]
    top_zones = standard.top_pickup_zones(spark, deliver(trips, zone_lookup=zones))
    assert to_tuples(top_zones.select("zone", "trip_count_rank")) == list(
        zip("klZbcdefgh", [1, 1] + [3] * 8)
    )


def test_vendor_revenue_change_skips_months_without_trips(spark, deliver):
    months = standard.vendor_months(
        spark, deliver([make_trip(), make_trip("2024-03-01", total_amount=20.0)])
    )
    assert to_tuples(months.select("month", "revenue_change_from_previous_month")) == [
        (1, None),
        (3, 7),
    ]


def test_trips_in_progress_spans_midnight_and_excludes_dropoff_time(spark, deliver):
    overnight = [make_trip("2024-01-10 23:50", minutes=20)] * 2
    next_day = [
        make_trip("2024-01-11 00:05", minutes=1),
        make_trip("2024-01-11 00:10"),
        make_trip("2024-01-11 00:10"),
    ]
    assert [
        row[2:]
        for row in sorted(
            to_tuples(trips_in_progress(spark, deliver(overnight + next_day)))
        )
    ] == [
        (2, datetime(2024, 1, 10, 23, 50)),
        (3, datetime(2024, 1, 11, 0, 5)),
    ]


def test_trimming_is_iterative_and_keeps_values_at_exactly_three_stddevs(
    spark, deliver
):
    boundary_trips = [make_trip(minutes=10)] * 9 + [make_trip(minutes=20)]
    masked_outlier_trips = [
        make_trip(minutes=minutes, dolocationid=3) for minutes in [10] * 20 + [30, 290]
    ]
    routes = route_trimmed_duration(
        spark, deliver(boundary_trips + masked_outlier_trips)
    )
    assert [row[2:] for row in sorted(to_tuples(routes))] == [
        (10, 10, 0, 11),
        (22, 20, 2, 10),
    ]


def test_zone_revision_effective_time_is_inclusive(spark, deliver):
    revisions = [(1, 1, datetime(2024, 1, 10, 12), "South", "Harbour")]
    input_dir = deliver(
        [make_trip("2024-01-10 11:59:59.999999"), make_trip("2024-01-10 12:00")],
        zone_revisions=revisions,
    )
    assert sorted(to_tuples(borough_revenue_as_of(spark, input_dir))) == [
        (1, "North", 1, 13, 0),
        (1, "South", 1, 13, 1),
    ]


def test_refunds_and_duplicates_are_matched_to_their_charges(spark, deliver):
    refund = make_trip(fare_amount=-10.004, total_amount=-13.0)
    input_dir = deliver(
        [make_trip(), make_trip(), refund, refund, refund, make_trip("2024-01-11")]
    )
    assert to_tuples(match_fare_reversals(spark, input_dir)) == [(1, 1, 3, 2, 20)]
    assert to_tuples(net_monthly_revenue(spark, input_dir)) == [
        (1, 1, 3, 1, 39, 13, 13, 13)
    ]


def test_reissue_diff_distinguishes_null_from_nan_but_ignores_sign_of_zero(
    spark, deliver
):
    old = [make_trip(tolls_amount=0.0, fare_amount=nan), make_trip(tip_amount=None)]
    new = [make_trip(tolls_amount=-0.0, fare_amount=nan), make_trip(tip_amount=nan)]
    differences = reissue_differences(spark, deliver(old, trip_reissues=new)).orderBy(
        "copies_after"
    )
    assert to_tuples(
        differences.select("tip_amount", "copies_before", "copies_after")
    ) == [(None, 1, 0), ("NaN", 0, 1)]


def test_drift_detects_distribution_shift_with_unchanged_mean(spark, deliver):
    february = [make_trip("2024-02-02", fare_amount=fare) for fare in (5.0, 15.0)]
    drift = vendor_measure_drift(spark, deliver([make_trip(), *february])).where(
        "largest_gap > 0"
    )
    assert to_tuples(drift) == [(1, date(2024, 2, 1), "fare_amount", 2, 1, 0.5, 5)]


def test_reports_handle_period_spanning_year_boundary(spark, deliver):
    mondays = [make_trip("2025-12-22 08:00")] + [make_trip("2026-01-05 08:00")] * 3
    inputs = Inputs(spark, deliver([*mondays, make_trip()]), NEW_YEAR_PERIOD)

    assert to_tuples(demand_spikes(spark, inputs)) == [
        (1, date(2026, 1, 5), 8, 3, Decimal("0.50"))
    ]
    assert [row[:2] for row in to_tuples(standard.january_days(spark, inputs))] == [
        (date(2026, 1, 5), 3)
    ]
    assert zone_daily_trend(spark, inputs).count() == NEW_YEAR_PERIOD.days
    quarters = calendar_rollup(spark, inputs).where("rollup_level = 'quarter'")
    assert sorted(
        to_tuples(quarters.select("year", "quarter", "parent_share_pct"))
    ) == [(2025, 4, 100), (2026, 1, 100)]
    gaps = sorted(to_tuples(hour_coverage_gaps(spark, inputs)))
    assert [(row[0], row[-1]) for row in gaps] == [
        (1, 8),
        (1, 14 * 24 - 1),
        (1, 15 + 24),
        (2, 16 * 24),
    ]
