WITH hours AS (
    SELECT pickup_location_id, pickup_date, day_of_week, hour, count(*) AS trip_count FROM facts GROUP BY ALL
),
usual AS (
    SELECT pickup_location_id, day_of_week, hour, count(*) AS all_weeks FROM facts GROUP BY ALL
)
SELECT pickup_location_id, pickup_date, hour, trip_count,
       (round(100 * (all_weeks - trip_count) / 12) / 100)::DECIMAL(18, 2) AS baseline_trips
FROM hours JOIN usual USING (pickup_location_id, day_of_week, hour)
WHERE trip_count >= 3 AND 12 * trip_count >= 4 * (all_weeks - trip_count)
