SELECT * EXCLUDE (sorted), sorted[(50 * trip_count + 99) // 100] AS p50_minutes,
       sorted[(90 * trip_count + 99) // 100] AS p90_minutes, sorted[(95 * trip_count + 99) // 100] AS p95_minutes
FROM (SELECT pickup_location_id, dropoff_location_id, count(*) AS trip_count, list_sort(list(trip_duration)) AS sorted
      FROM facts GROUP BY ALL)
