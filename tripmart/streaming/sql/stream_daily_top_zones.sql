SELECT *, rank() OVER (PARTITION BY pickup_date ORDER BY trip_count DESC) AS trip_count_rank
FROM (SELECT pickup_date, borough, zone, count(*) AS trip_count FROM facts GROUP BY ALL)
QUALIFY row_number() OVER (PARTITION BY pickup_date ORDER BY trip_count DESC, borough, zone) <= 10
