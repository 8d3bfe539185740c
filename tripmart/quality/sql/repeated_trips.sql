SELECT vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid, trip_distance, fare_amount,
       count(*) AS copies, count(DISTINCT source_file) AS file_count, min(source_file) AS first_file
FROM clean GROUP BY ALL HAVING copies > 1
