SELECT if(channel = 'file', 'raw_trips', 'trip_feed') AS input_name, source_file, message_id, trip_ref, revision,
       received_at, vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance,
       store_and_fwd_flag, pulocationid, dolocationid, payment_type, fare_amount, surcharge_amount,
       filled_tip AS tip_amount, tolls_amount, total_amount, remark, trip_duration
FROM judged WHERE is_clean AND channel <> 'reissue'
