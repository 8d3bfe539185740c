SELECT pickup_date, count(*) AS trip_count, sum(total_amount)::DECIMAL(18, 2) AS total_revenue,
       (round(100 * sum(passenger_count) / count(*)) / 100)::DECIMAL(18, 2) AS avg_passenger_count,
       (round(100 * sum(trip_distance) / count(*)) / 100)::DECIMAL(18, 2) AS avg_trip_distance
FROM facts WHERE month = 1 GROUP BY ALL
ORDER BY 1
