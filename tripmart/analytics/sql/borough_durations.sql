SELECT city, borough, count(*) AS trip_count,
       (round(100 * sum(trip_duration) / count(*)) / 100)::DECIMAL(18, 2) AS avg_trip_duration_minutes,
       (round(100 * sum(trip_distance) / count(*)) / 100)::DECIMAL(18, 2) AS avg_trip_distance
FROM facts GROUP BY ALL
ORDER BY 4 DESC, 2
