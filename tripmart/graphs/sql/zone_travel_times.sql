WITH RECURSIVE links AS (
    SELECT pickup_location_id AS origin, dropoff_location_id AS destination,
           list_sort(list(trip_duration))[(count(*) + 1) // 2] AS direct_minutes
    FROM facts WHERE origin <> destination GROUP BY ALL HAVING count(*) >= 3
),
-- Each step holds the best chains so far, and another follows as long as one of them uses as many links as it may.
steps AS (
    SELECT 1 AS step, origin, destination, (direct_minutes::DECIMAL(18, 2), 1) AS best FROM links
    UNION ALL
    SELECT step + 1, origin, destination, min(best)
    FROM (FROM steps
          UNION ALL
          SELECT step, steps.origin, links.destination, ((best[1] + direct_minutes)::DECIMAL(18, 2), best[2] + 1)
          FROM steps JOIN links ON links.origin = steps.destination AND links.destination <> steps.origin
          WHERE best[2] = step)
    WHERE EXISTS (FROM steps WHERE best[2] = step)
    GROUP BY ALL
)
SELECT origin AS from_location_id, destination AS to_location_id, min(best)[1] AS minutes, min(best)[2] AS link_count,
       direct_minutes
FROM steps LEFT JOIN links USING (origin, destination) GROUP BY ALL
