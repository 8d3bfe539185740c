SELECT service_id, month, count(*) AS trip_count, count(*) - count(difference) AS unchecked_count,
       count(*) FILTER (difference <> 0) AS mismatch_count,
       coalesce(sum(difference), 0)::DECIMAL(18, 2) AS net_difference,
       coalesce(sum(abs(difference)), 0)::DECIMAL(18, 2) AS absolute_difference
FROM (SELECT *, CASE WHEN abs(surcharge_amount) < 1e6 AND abs(tolls_amount) < 1e6
                     THEN total_amount - fare_amount - tip_amount
                          - TRY_CAST(surcharge_amount::VARCHAR AS DECIMAL(12, 2))
                          - TRY_CAST(tolls_amount::VARCHAR AS DECIMAL(12, 2)) END AS difference
      FROM facts)
GROUP BY ALL
