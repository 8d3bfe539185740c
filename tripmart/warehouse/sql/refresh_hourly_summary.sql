SELECT pickup_date, hour, pickup_location_id, payment_id, service_id, count(*) AS trip_count,
       sum(fare_amount)::DECIMAL(18, 2) AS fare_sum, sum(tip_amount)::DECIMAL(18, 2) AS tip_sum,
       sum(total_amount)::DECIMAL(18, 2) AS total_sum, sum(trip_distance)::DECIMAL(18, 2) AS distance_sum,
       sum(trip_duration)::DECIMAL(18, 2) AS duration_sum, sum(passenger_count)::BIGINT AS passenger_sum
FROM facts GROUP BY ALL
