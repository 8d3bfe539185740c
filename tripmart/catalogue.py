"""Registry of all jobs by topic. Each job takes ``(spark, source)`` plus options and returns a DataFrame."""

from __future__ import annotations

from tripmart.analytics import (
    changes,
    demand,
    distributions,
    estimates,
    flows,
    hierarchies,
    standard,
    trends,
)
from tripmart.cleaning import all_columns, clean_files
from tripmart.exports import charts, results, trips
from tripmart.graphs import communities, flow_rank, travel_times
from tripmart.models import (
    anomalies,
    demand_clusters,
    demand_forecast,
    tariffs,
    tip_propensity,
    trip_duration,
)
from tripmart.plans import end_to_end
from tripmart.quality import (
    deliveries,
    drift,
    loss_patterns,
    profile,
    reconcile,
    rejections,
    revenue,
)
from tripmart.streaming import (
    boards,
    facts,
    feed_counts,
    feed_facts,
    feed_revisions,
    spells,
)
from tripmart.warehouse import (
    adhoc,
    archive,
    compaction,
    incremental,
    load,
    publishing,
    readmission,
    summary,
    zone_revisions,
)

JOBS_BY_TOPIC = {
    "Building the warehouse": [
        end_to_end.run_end_to_end,
        clean_files.clean_monthly_files,
        all_columns.clean_keeping_all_columns,
        load.load_warehouse,
        load.load_fact_trip,
        load.load_dim_time,
        load.load_dim_locations,
        publishing.publish_warehouse_catalog,
    ],
    "Keeping it current": [
        incremental.load_files_incrementally,
        incremental.replace_reissued_files,
        zone_revisions.upsert_zone_dimension,
        zone_revisions.zone_dimension_history,
        readmission.readmit_rejected_trips,
        summary.refresh_hourly_summary,
        archive.archive_old_facts,
        compaction.compact_fact_table,
    ],
    "The twelve standard questions": [
        standard.trip_count_rollup,
        standard.revenue_rollup,
        standard.zone_fares,
        standard.borough_durations,
        standard.january_days,
        standard.cash_months,
        standard.hour_weekday_demand,
        standard.length_by_payment,
        standard.top_pickup_zones,
        standard.tip_ranking,
        standard.borough_peak_hours,
        standard.vendor_months,
    ],
    "More reports": [
        adhoc.adhoc_star_sql,
        demand.demand_by_hour_and_day_type,
        demand.hour_weekday_matrix,
        demand.demand_spikes,
        demand.trips_in_progress,
        hierarchies.calendar_rollup,
        hierarchies.dropoff_location_rollup,
        hierarchies.revenue_cube,
        flows.borough_flow_matrix,
        flows.top_routes_per_borough,
        flows.zone_net_flow,
        flows.borough_hour_speed,
        trends.zone_daily_trend,
        trends.zone_rank_changes,
        trends.zone_revenue_concentration,
        trends.borough_revenue_as_of,
        changes.revenue_change_drivers,
        changes.feed_revenue_restatements,
        distributions.route_duration_percentiles,
        distributions.route_trimmed_duration,
        distributions.tip_percentage_histogram,
        distributions.fare_outliers,
        estimates.approx_distinct_routes,
        estimates.approx_measure_quantiles,
        estimates.approx_frequent_routes,
    ],
    "Exports": [
        results.export_olap_results,
        charts.export_chart_extracts,
        trips.export_flat_trips,
        trips.stratified_trip_sample,
    ],
    "Audits": [
        deliveries.check_required_inputs,
        deliveries.file_period_audit,
        deliveries.hour_coverage_gaps,
        deliveries.reissue_differences,
        profile.raw_column_profile,
        drift.vendor_measure_drift,
        clean_files.clean_report,
        rejections.cleaning_rule_failures,
        loss_patterns.dropped_row_patterns,
        rejections.validate_warehouse_rules,
        rejections.orphan_codes,
        rejections.quarantine_trips,
        revenue.repeated_trips,
        revenue.match_fare_reversals,
        revenue.net_monthly_revenue,
        revenue.total_amount_audit,
        reconcile.reconcile_warehouse,
        reconcile.audit_warehouse_tables,
    ],
    "Streams": [
        facts.stream_load_facts,
        boards.stream_sliding_borough_revenue,
        boards.stream_daily_top_zones,
        spells.stream_zone_busy_spells,
        feed_counts.stream_hourly_zone_demand,
        feed_counts.stream_feed_health,
        feed_revisions.stream_feed_upsert,
        feed_revisions.stream_feed_corrections,
        feed_facts.stream_feed_into_warehouse,
    ],
    "The zone network": [
        flow_rank.zone_flow_rank,
        travel_times.zone_travel_times,
        communities.zone_communities,
    ],
    "Models": [
        trip_duration.trip_duration_model,
        tip_propensity.tip_propensity_model,
        tariffs.fare_regression,
        demand_forecast.zone_demand_forecast,
        demand_clusters.zone_demand_clusters,
        anomalies.trip_anomaly_scores,
    ],
}

JOBS = {job.__name__: job for jobs in JOBS_BY_TOPIC.values() for job in jobs}
