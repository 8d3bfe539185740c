SELECT *, rank() OVER (ORDER BY trip_count DESC) AS trip_count_rank
FROM (SELECT borough, zone, count(*) AS trip_count, sum(total_amount)::DECIMAL(18, 2) AS total_revenue
      FROM facts GROUP BY ALL)
ORDER BY 5, 1, 2 LIMIT 10
