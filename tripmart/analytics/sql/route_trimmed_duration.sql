WITH RECURSIVE passes AS (
    SELECT pickup_location_id, dropoff_location_id, count(*) AS trip_count, 0 AS number,
           list((100 * trip_duration)::HUGEINT) AS kept
    FROM facts GROUP BY ALL
    UNION ALL
    SELECT pickup_location_id, dropoff_location_id, trip_count, number + 1,
           [value FOR value IN kept IF (n * value - total) * (n * value - total) <= 9 * (n * squares - total * total)]
               AS still_kept
    FROM (SELECT *, len(kept) AS n, list_sum(kept) AS total, list_sum([value * value FOR value IN kept]) AS squares
          FROM passes)
    WHERE len(still_kept) < n
)
SELECT pickup_location_id, dropoff_location_id, trip_count, len(kept) AS kept_count, number AS rounds,
       (round(list_sum(kept) / len(kept)) / 100)::DECIMAL(8, 2) AS avg_minutes
FROM passes
QUALIFY number = max(number) OVER (PARTITION BY pickup_location_id, dropoff_location_id)
