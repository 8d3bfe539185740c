-- Which fact gets which trip_id is open, so only the set of ids can be compared.
SELECT row_number() OVER () AS trip_id, time_id, pickup_location_id, dropoff_location_id, payment_id, service_id,
       fare_amount, tip_amount, total_amount, trip_distance, passenger_count, trip_duration
FROM facts JOIN {warehouse/load_dim_time} USING (pickup_date, hour)
