WITH pauses AS (
    SELECT pulocationid, tpep_pickup_datetime AS pickup,
           pickup > lag(pickup) OVER (PARTITION BY pulocationid ORDER BY pickup) + INTERVAL 15 MINUTES AS after_pause
    FROM clean
)
SELECT pulocationid, min(pickup) AS first_pickup, max(pickup) AS last_pickup, count(*) AS trip_count
FROM (SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY pulocationid ORDER BY pickup) AS spell FROM pauses)
GROUP BY pulocationid, spell
