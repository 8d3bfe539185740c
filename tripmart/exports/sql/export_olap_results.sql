WITH answers (query_number, header, row_count, trips) AS (
    SELECT 1, 'month,pickup_date,hour,rollup_level,trip_count',
           count(*), sum(trip_count) FROM {analytics/trip_count_rollup}
    UNION ALL SELECT 2, 'quarter,month,rollup_level,trip_count,total_revenue,avg_total_amount',
           count(*), sum(trip_count) FROM {analytics/revenue_rollup}
    UNION ALL SELECT 3, 'city,borough,zone,trip_count,avg_fare_amount,avg_total_amount',
           count(*), sum(trip_count) FROM {analytics/zone_fares}
    UNION ALL SELECT 4, 'city,borough,trip_count,avg_trip_duration_minutes,avg_trip_distance',
           count(*), sum(trip_count) FROM {analytics/borough_durations}
    UNION ALL SELECT 5, 'pickup_date,trip_count,total_revenue,avg_passenger_count,avg_trip_distance',
           count(*), sum(trip_count) FROM {analytics/january_days}
    UNION ALL SELECT 6, 'month,payment_type,trip_count,total_revenue,avg_total_amount',
           count(*), sum(trip_count) FROM {analytics/cash_months}
    UNION ALL SELECT 7, 'hour,day_of_week,day_type,trip_count,total_revenue',
           count(*), sum(trip_count) FROM {analytics/hour_weekday_demand}
    UNION ALL SELECT 8, 'trip_length_category,payment_type,trip_count,total_revenue,avg_tip_amount',
           count(*), sum(trip_count) FROM {analytics/length_by_payment}
    UNION ALL SELECT 9, 'borough,zone,trip_count,total_revenue,trip_count_rank',
           count(*), sum(trip_count) FROM {analytics/top_pickup_zones}
    UNION ALL SELECT 10,
           'payment_type,payment_category,trip_count,total_tips,total_fares,avg_tip_percentage,tip_percentage_rank',
           count(*), sum(trip_count) FROM {analytics/tip_ranking}
    UNION ALL SELECT 11, 'borough,hour,trip_count,borough_hour_rank',
           count(*), sum(trip_count) FROM {analytics/borough_peak_hours}
    UNION ALL SELECT 12,
           'vendor_name,month,trip_count,total_revenue,revenue_change_from_previous_month,monthly_vendor_rank',
           count(*), sum(trip_count) FROM {analytics/vendor_months}
)
SELECT query_number, 'result_q' || query_number || '.csv' AS file_name, header, row_count,
       coalesce(trips, 0)::BIGINT AS trip_count_sum
FROM answers
