WITH empty_hours AS (
    SELECT vendor_id, unnest(range(TIMESTAMP '2024-01-01', TIMESTAMP '2024-04-01', INTERVAL 1 HOUR)) AS start
    FROM vendor_codes
    EXCEPT SELECT vendorid, date_trunc('hour', tpep_pickup_datetime) FROM clean
)
SELECT vendor_id, min(start) AS gap_start, max(start) + INTERVAL 1 HOUR AS gap_end, count(*)::INTEGER AS gap_hours
FROM (SELECT *, start - to_hours(row_number() OVER (PARTITION BY vendor_id ORDER BY start)) AS run FROM empty_hours)
GROUP BY vendor_id, run
