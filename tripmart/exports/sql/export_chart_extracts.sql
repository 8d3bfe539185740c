WITH points (chart, label, series, value) AS (
    SELECT 'revenue_by_month', month::VARCHAR, quarter::VARCHAR, total_revenue
    FROM {analytics/revenue_rollup} WHERE month IS NOT NULL
    UNION ALL SELECT 'demand_by_hour', hour, day_type, count(*) FROM facts GROUP BY ALL
    UNION ALL SELECT 'top_zones', zone, borough, trip_count FROM {analytics/top_pickup_zones}
    UNION ALL SELECT 'tip_by_payment', payment_type, payment_category, avg_tip_percentage FROM {analytics/tip_ranking}
    UNION ALL SELECT 'duration_by_borough', borough, city, avg_trip_duration_minutes FROM {analytics/borough_durations}
    UNION ALL SELECT 'heatmap_hour_dow', hour, day_of_week, count(*) FROM facts GROUP BY ALL
)
SELECT * REPLACE (value::DECIMAL(18, 2) AS value) FROM points
