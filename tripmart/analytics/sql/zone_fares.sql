SELECT city, borough, zone, count(*) AS trip_count,
       (round(100 * sum(fare_amount) / count(*)) / 100)::DECIMAL(18, 2) AS avg_fare_amount,
       (round(100 * sum(total_amount) / count(*)) / 100)::DECIMAL(18, 2) AS avg_total_amount
FROM facts GROUP BY ALL
ORDER BY 1, 2, 4 DESC, 3
