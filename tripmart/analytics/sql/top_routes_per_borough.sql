SELECT month, borough, (row_number() OVER busiest_first)::INTEGER AS route_rank, * EXCLUDE (month, borough)
FROM (SELECT month, borough, pickup_location_id, dropoff_location_id, zone AS pickup_zone, dropoff_zone,
             count(*) AS trip_count, sum(total_amount)::DECIMAL(18, 2) AS total_revenue
      FROM facts GROUP BY ALL)
WINDOW busiest_first AS (PARTITION BY month, borough ORDER BY trip_count DESC, pickup_location_id, dropoff_location_id)
QUALIFY route_rank <= 5
