SELECT source_file, count(*) FILTER (is_mended) AS readmitted,
       sum(if(is_mended, total, 0))::DECIMAL(18, 2) AS readmitted_revenue,
       count(*) FILTER (NOT is_mended) AS still_rejected
FROM (SELECT *, list_has_all(['pickup_location_fk', 'dropoff_location_fk'], breaches)
                AND pulocationid IN (SELECT location_id FROM valid_zone_names)
                AND dolocationid IN (SELECT location_id FROM valid_zone_names) AS is_mended
      FROM clean WHERE NOT is_fact)
GROUP BY ALL
