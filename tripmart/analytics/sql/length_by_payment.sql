SELECT CASE WHEN trip_distance >= 10 THEN '10+' WHEN trip_distance >= 5 THEN '5-10' WHEN trip_distance >= 3 THEN '3-5'
            WHEN trip_distance >= 1 THEN '1-3' ELSE '0-1' END || ' mi' AS trip_length_category,
       payment_type, count(*) AS trip_count, sum(total_amount)::DECIMAL(18, 2) AS total_revenue,
       (round(100 * sum(tip_amount) / count(*)) / 100)::DECIMAL(18, 2) AS avg_tip_amount
FROM facts GROUP BY 1, 2
ORDER BY regexp_extract(trip_length_category, '\d+')::INTEGER, 2
