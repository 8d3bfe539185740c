-- Means are rounded as whole cents, where a half is exact in a double. Measures are rounded from their text.
WITH reported AS (
    SELECT *, date_diff('microsecond', tpep_pickup_datetime, tpep_dropoff_datetime) / 60e6 AS trip_duration
    FROM (FROM raw_trips SELECT 'file' AS channel, *
          UNION ALL BY NAME FROM trip_reissues SELECT 'reissue' AS channel, *
          UNION ALL BY NAME FROM trip_feed SELECT 'feed' AS channel, *)
),
judged AS (
    SELECT *, len(failures) = 0 AS is_clean,
           CASE WHEN tip_amount IS NULL OR isnan(tip_amount) THEN 0 ELSE tip_amount END AS filled_tip
    FROM (SELECT *, [rule FOR rule IN [
        CASE WHEN tpep_pickup_datetime IS NULL OR tpep_dropoff_datetime IS NULL
                  OR pulocationid IS NULL OR dolocationid IS NULL THEN 'missing_key' END,
        CASE WHEN (tpep_pickup_datetime >= '2024-01-01' AND tpep_pickup_datetime < '2024-04-01') IS NOT TRUE
             THEN 'pickup_period' END,
        CASE WHEN (trip_distance > 0 AND trip_distance < 200) IS NOT TRUE THEN 'trip_distance' END,
        CASE WHEN (fare_amount > 0 AND fare_amount < 500) IS NOT TRUE THEN 'fare_amount' END,
        CASE WHEN (total_amount > 0 AND NOT isnan(total_amount)) IS NOT TRUE THEN 'total_amount' END,
        CASE WHEN (passenger_count BETWEEN 1 AND 6) IS NOT TRUE THEN 'passenger_count' END,
        CASE WHEN (trip_duration BETWEEN 1 AND 300) IS NOT TRUE THEN 'trip_duration' END
    ] IF rule IS NOT NULL] AS failures FROM reported)
),
screened AS (
    SELECT *, is_clean AND len(breaches) = 0 AS is_fact
    FROM (SELECT *,
        TRY_CAST(fare_amount::VARCHAR AS DECIMAL(18, 2)) AS fare,
        TRY_CAST(filled_tip::VARCHAR AS DECIMAL(18, 2)) AS tip,
        TRY_CAST(total_amount::VARCHAR AS DECIMAL(18, 2)) AS total,
        TRY_CAST(trip_distance::VARCHAR AS DECIMAL(18, 2)) AS miles,
        TRY_CAST(trip_duration::VARCHAR AS DECIMAL(18, 2)) AS minutes,
        [rule FOR rule IN [
            CASE WHEN (pulocationid IN (SELECT locationid FROM zone_lookup)) IS NOT TRUE THEN 'pickup_location_fk' END,
            CASE WHEN (dolocationid IN (SELECT locationid FROM zone_lookup)) IS NOT TRUE THEN 'dropoff_location_fk' END,
            CASE WHEN (payment_type IN (SELECT payment_id FROM payment_codes)) IS NOT TRUE THEN 'payment_fk' END,
            CASE WHEN (vendorid IN (SELECT vendor_id FROM vendor_codes)) IS NOT TRUE THEN 'service_fk' END,
            CASE WHEN fare = 0 THEN 'fare_positive' END,
            CASE WHEN total = 0 THEN 'total_positive' END,
            CASE WHEN miles = 0 THEN 'distance_positive' END,
            CASE WHEN (abs(tip) < 100000000 AND abs(total) < 100000000) IS NOT TRUE THEN 'amount_range' END
        ] IF rule IS NOT NULL] AS breaches FROM judged)
),
clean AS (
    SELECT * REPLACE (filled_tip AS tip_amount) FROM screened WHERE channel = 'file' AND is_clean
),
messages AS (
    SELECT DISTINCT ON (message_id) * REPLACE (filled_tip AS tip_amount),
           count(*) OVER (PARTITION BY message_id) AS deliveries
    FROM judged WHERE channel = 'feed'
),
zone_names AS (
    SELECT locationid AS location_id, valid_from, revision_id, 'New York City' AS city,
           CASE WHEN zone_name NOT IN tokens THEN zone_name ELSE 'Unknown' END AS zone,
           CASE WHEN borough NOT IN tokens THEN borough ELSE 'Unknown' END AS borough
    FROM (SELECT *, ['', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN',
                     '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'] AS tokens
          FROM (FROM zone_lookup UNION ALL BY NAME FROM zone_revisions))
),
locations AS (
    SELECT location_id, zone, borough, city FROM zone_names WHERE revision_id IS NULL
),
valid_zone_names AS (
    FROM zone_names
    WHERE revision_id IS NULL
       OR location_id > 0 AND valid_from IS NOT NULL AND length(zone) <= 120 AND length(borough) <= 80
),
facts_of_any_channel AS (
    SELECT channel, source_file, tpep_pickup_datetime AS pickup_at, tpep_dropoff_datetime AS dropoff_at,
           pickup_at::DATE AS pickup_date, year(pickup_at)::SMALLINT AS year, quarter(pickup_at)::SMALLINT AS quarter,
           month(pickup_at)::SMALLINT AS month, day(pickup_at)::SMALLINT AS day, hour(pickup_at)::SMALLINT AS hour,
           isodow(pickup_at)::SMALLINT AS day_of_week, if(day_of_week > 5, 'Weekend', 'Weekday') AS day_type,
           pulocationid AS pickup_location_id, dolocationid AS dropoff_location_id, vendorid AS service_id,
           pickup.city, pickup.borough, pickup.zone, dropoff.borough AS dropoff_borough, dropoff.zone AS dropoff_zone,
           payment_codes.*, vendor_name, service_type,
           TRY_CAST(fare AS DECIMAL(10, 2)) AS fare_amount, TRY_CAST(tip AS DECIMAL(10, 2)) AS tip_amount,
           TRY_CAST(total AS DECIMAL(10, 2)) AS total_amount, TRY_CAST(miles AS DECIMAL(10, 2)) AS trip_distance,
           TRY_CAST(trunc(passenger_count) AS SMALLINT) AS passenger_count,
           TRY_CAST(minutes AS DECIMAL(8, 2)) AS trip_duration, surcharge_amount, tolls_amount
    FROM screened
    JOIN locations AS pickup ON pickup.location_id = pulocationid
    JOIN locations AS dropoff ON dropoff.location_id = dolocationid
    JOIN payment_codes ON payment_id = screened.payment_type
    JOIN vendor_codes ON vendor_id = vendorid
    WHERE is_fact
),
facts AS (
    FROM facts_of_any_channel WHERE channel = 'file'
)
