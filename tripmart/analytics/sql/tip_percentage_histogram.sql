SELECT *,
       (round(10000 * trip_count / sum(trip_count) OVER (PARTITION BY payment_type)) / 100)::DECIMAL(5, 2) AS share_pct
FROM (SELECT payment_type,
             CASE WHEN tip_amount < 0 THEN 'negative' WHEN tip_amount = 0 THEN 'none'
                  WHEN tip_amount < 0.10 * fare_amount THEN '0-10' WHEN tip_amount < 0.15 * fare_amount THEN '10-15'
                  WHEN tip_amount < 0.20 * fare_amount THEN '15-20' WHEN tip_amount < 0.25 * fare_amount THEN '20-25'
                  WHEN tip_amount < 0.30 * fare_amount THEN '25-30' ELSE '30+' END AS tip_band,
             count(*) AS trip_count
      FROM facts GROUP BY ALL)
