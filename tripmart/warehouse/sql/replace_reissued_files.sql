SELECT source_file, month, count(*) FILTER (was_in) AS trips_before, count(*) FILTER (is_in) AS trips_after,
       sum(if(was_in, total_amount, 0))::DECIMAL(18, 2) AS revenue_before,
       sum(if(is_in, total_amount, 0))::DECIMAL(18, 2) AS revenue_after
FROM (SELECT *, channel = 'file' AS was_in,
             channel = 'reissue' OR source_file NOT IN (SELECT source_file FROM trip_reissues) AS is_in
      FROM facts_of_any_channel WHERE channel <> 'feed')
GROUP BY ALL
