SELECT borough, hour, count(*) AS trip_count, rank() OVER busiest_first AS borough_hour_rank
FROM facts GROUP BY 1, 2
WINDOW busiest_first AS (PARTITION BY borough ORDER BY count(*) DESC)
ORDER BY 1, 4, 2
