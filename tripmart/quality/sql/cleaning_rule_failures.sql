SELECT source_file, rule, count(*) AS file_rows, count(*) FILTER (rule IN failures) AS failed_rows,
       count(*) FILTER (failures = [rule]) AS only_reason_rows
FROM (SELECT source_file, failures,
             unnest(['missing_key', 'pickup_period', 'trip_distance', 'fare_amount', 'total_amount',
                     'passenger_count', 'trip_duration']) AS rule
      FROM judged WHERE channel = 'file')
GROUP BY ALL
