SELECT month, payment_type, count(*) AS trip_count, sum(total_amount)::DECIMAL(18, 2) AS total_revenue,
       (round(100 * sum(total_amount) / count(*)) / 100)::DECIMAL(18, 2) AS avg_total_amount
FROM facts WHERE payment_type = 'Cash' GROUP BY ALL
ORDER BY 1
