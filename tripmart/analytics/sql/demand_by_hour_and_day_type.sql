SELECT hour, day_type, trip_count, day_count,
       (round(100 * trip_count / day_count) / 100)::DECIMAL(18, 2) AS avg_trips_per_day
FROM (SELECT hour, day_type, count(*) AS trip_count FROM facts GROUP BY ALL)
JOIN (SELECT day_type, count(DISTINCT pickup_date) AS day_count FROM facts GROUP BY ALL) USING (day_type)
