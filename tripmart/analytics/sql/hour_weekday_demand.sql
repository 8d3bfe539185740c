SELECT hour, day_of_week, day_type, count(*) AS trip_count, sum(total_amount)::DECIMAL(18, 2) AS total_revenue
FROM facts GROUP BY ALL
ORDER BY 1, 2
