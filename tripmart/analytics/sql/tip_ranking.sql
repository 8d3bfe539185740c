SELECT * EXCLUDE (mean_percent), mean_percent::DECIMAL(18, 2) AS avg_tip_percentage,
       rank() OVER (ORDER BY mean_percent DESC) AS tip_percentage_rank
FROM (SELECT payment_type, payment_category, count(*) AS trip_count, sum(tip_amount)::DECIMAL(18, 2) AS total_tips,
             sum(fare_amount)::DECIMAL(18, 2) AS total_fares,
             (100 * favg(tip_amount / fare_amount))::DECIMAL(28, 10) AS mean_percent
      FROM facts GROUP BY ALL)
ORDER BY 7, 1, 2
