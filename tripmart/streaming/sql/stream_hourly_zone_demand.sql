SELECT hour_start, pulocationid, count(*) AS trip_count,
       count(*) FILTER (received_at > hour_start + INTERVAL 3 HOURS) AS late_count
FROM (SELECT *, date_trunc('hour', tpep_pickup_datetime) AS hour_start FROM messages WHERE is_clean AND revision = 1)
GROUP BY ALL
