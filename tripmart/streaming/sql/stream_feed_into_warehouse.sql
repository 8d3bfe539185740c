SELECT channel AS origin, tpep_pickup_datetime::DATE AS pickup_date, hour(tpep_pickup_datetime)::SMALLINT AS hour,
       borough, count(*) AS trip_count, sum(total)::DECIMAL(18, 2) AS total_revenue,
       sum(tip)::DECIMAL(18, 2) AS total_tips
FROM (FROM screened WHERE channel = 'file'
      UNION ALL
      FROM screened WHERE channel = 'feed'
      QUALIFY row_number() OVER (PARTITION BY trip_ref ORDER BY revision DESC, message_id DESC) = 1)
JOIN locations ON location_id = pulocationid
WHERE is_fact
GROUP BY ALL
