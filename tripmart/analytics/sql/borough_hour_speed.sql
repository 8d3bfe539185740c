SELECT borough, day_type, hour, count(*) AS trip_count,
       (round(600000 * sum(trip_distance) / (100 * sum(trip_duration))) / 100)::DECIMAL(18, 2) AS speed_mph,
       (round(10000 * sum(fare_amount) / (100 * sum(trip_distance))) / 100)::DECIMAL(18, 2) AS fare_per_mile
FROM facts GROUP BY ALL
