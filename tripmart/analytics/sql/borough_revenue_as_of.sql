SELECT month, versions.borough, count(*) AS trip_count, sum(total_amount)::DECIMAL(18, 2) AS total_revenue,
       count(*) FILTER (versions.borough <> facts.borough) AS reassigned_count
FROM facts
JOIN {warehouse/zone_dimension_history} AS versions
  ON location_id = pickup_location_id
 AND (valid_from IS NULL OR valid_from <= pickup_at) AND (valid_to IS NULL OR pickup_at < valid_to)
GROUP BY ALL
