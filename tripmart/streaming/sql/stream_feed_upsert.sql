SELECT trip_ref, message_id, revision, received_at, vendorid, tpep_pickup_datetime, tpep_dropoff_datetime,
       passenger_count, trip_distance, store_and_fwd_flag, pulocationid, dolocationid, payment_type, fare_amount,
       surcharge_amount, tip_amount, tolls_amount, total_amount, remark, trip_duration
FROM messages
QUALIFY row_number() OVER (PARTITION BY trip_ref ORDER BY revision DESC, message_id DESC) = 1 AND is_clean
