SELECT source_file,
       CASE WHEN file_name IS NULL THEN 'unlisted_file' WHEN tpep_pickup_datetime IS NULL THEN 'no_pickup'
            WHEN tpep_pickup_datetime < period_start THEN 'before' WHEN tpep_pickup_datetime >= period_end THEN 'after'
            ELSE 'inside' END AS placement,
       count(*) AS raw_rows, count(*) FILTER (is_clean) AS clean_rows,
       min(tpep_pickup_datetime) AS first_pickup, max(tpep_pickup_datetime) AS last_pickup
FROM judged LEFT JOIN trip_files ON file_name = source_file
WHERE channel = 'file' GROUP BY ALL
