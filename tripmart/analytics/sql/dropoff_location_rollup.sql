SELECT city, dropoff_borough AS borough, dropoff_zone AS zone,
       ['zone', 'borough_total', 'city_total'][1 + bit_count(grouping(dropoff_borough, dropoff_zone))] AS rollup_level,
       count(*) AS trip_count, sum(passenger_count)::BIGINT AS passengers,
       sum(total_amount)::DECIMAL(18, 2) AS total_revenue,
       (round(100 * sum(trip_distance) / count(*)) / 100)::DECIMAL(18, 2) AS avg_trip_distance
FROM facts GROUP BY city, ROLLUP (dropoff_borough, dropoff_zone)
