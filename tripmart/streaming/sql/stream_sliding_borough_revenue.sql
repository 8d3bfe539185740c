SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, borough, count(*) AS trip_count,
       sum(total_amount)::DECIMAL(18, 2) AS total_revenue
FROM (SELECT *, time_bucket(INTERVAL 15 MINUTES, pickup_at) - to_minutes(unnest([0, 15, 30, 45])) AS window_start
      FROM facts)
GROUP BY ALL
