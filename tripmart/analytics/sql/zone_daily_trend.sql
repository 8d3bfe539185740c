WITH calendar AS (
    SELECT pickup_location_id, DATE '2024-01-01' + unnest(range(91))::INTEGER AS pickup_date
    FROM (SELECT DISTINCT pickup_location_id FROM facts)
),
days AS (
    SELECT pickup_location_id, pickup_date, count(total_amount) AS trip_count,
           coalesce(sum(total_amount), 0)::DECIMAL(18, 2) AS total_revenue
    FROM calendar LEFT JOIN facts USING (pickup_location_id, pickup_date) GROUP BY ALL
)
SELECT *, (sum(total_revenue) OVER by_day)::DECIMAL(18, 2) AS running_revenue,
       (round(avg(100 * trip_count) OVER (by_day ROWS 6 PRECEDING)) / 100)::DECIMAL(18, 2) AS avg_trips_7d,
       trip_count - lag(trip_count, 7) OVER by_day AS week_change
FROM days
WINDOW by_day AS (PARTITION BY pickup_location_id ORDER BY pickup_date)
