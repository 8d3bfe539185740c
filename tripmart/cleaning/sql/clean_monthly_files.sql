SELECT source_file, vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance,
       store_and_fwd_flag, pulocationid, dolocationid, payment_type, fare_amount, surcharge_amount, tip_amount,
       tolls_amount, total_amount, trip_duration
FROM clean
