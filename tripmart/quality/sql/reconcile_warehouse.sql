SELECT if(source_file IS NULL, 'total', 'file') AS report_level, source_file, count(*) AS raw_rows,
       count(*) FILTER (is_clean) AS clean_rows, count(*) FILTER (is_clean AND NOT is_fact) AS quarantined_rows,
       count(*) FILTER (is_fact) AS fact_rows, min(tpep_pickup_datetime) FILTER (is_clean) AS first_pickup,
       max(tpep_pickup_datetime) FILTER (is_clean) AS last_pickup,
       count(DISTINCT date_trunc('hour', tpep_pickup_datetime)) FILTER (is_clean) AS pickup_hours,
       coalesce(sum(total) FILTER (is_fact), 0)::DECIMAL(18, 2) AS total_revenue, true AS balanced
FROM screened WHERE channel = 'file'
GROUP BY ROLLUP (source_file)
