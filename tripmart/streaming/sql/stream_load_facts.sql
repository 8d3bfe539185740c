SELECT source_file, pickup_date, count(*) AS trip_count, sum(total_amount)::DECIMAL(18, 2) AS total_revenue,
       sum(tip_amount)::DECIMAL(18, 2) AS total_tips
FROM facts GROUP BY ALL
