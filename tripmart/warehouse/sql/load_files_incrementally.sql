SELECT row_number() OVER (ORDER BY first_file, pickup_date, hour) AS time_id, pickup_date, hour, first_file,
       count(total_amount) AS trip_count, coalesce(sum(total_amount), 0)::DECIMAL(18, 2) AS total_revenue
FROM (SELECT tpep_pickup_datetime::DATE AS pickup_date, hour(tpep_pickup_datetime)::SMALLINT AS hour,
             min(source_file) AS first_file
      FROM clean GROUP BY ALL)
LEFT JOIN facts USING (pickup_date, hour)
GROUP BY pickup_date, hour, first_file
