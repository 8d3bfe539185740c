WITH steps AS (
    SELECT borough, unnest([pickup_at, dropoff_at]) AS moment, unnest([1, -1]) AS step FROM facts
),
counted AS (
    SELECT *, sum(step) OVER (PARTITION BY borough ORDER BY moment) AS under_way FROM steps
)
SELECT borough, moment::DATE AS pickup_date, under_way::BIGINT AS peak_trips, moment AS peak_at
FROM counted WHERE step = 1
QUALIFY row_number() OVER (PARTITION BY borough, moment::DATE ORDER BY under_way DESC, moment) = 1
