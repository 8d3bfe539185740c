SELECT vendor_name, month, count(*) AS trip_count, sum(total_amount)::DECIMAL(18, 2) AS total_revenue,
       (sum(total_amount) - lag(sum(total_amount)) OVER by_month)::DECIMAL(18, 2) AS revenue_change_from_previous_month,
       rank() OVER richest_first AS monthly_vendor_rank
FROM facts GROUP BY 1, 2
WINDOW by_month AS (PARTITION BY vendor_name ORDER BY month),
       richest_first AS (PARTITION BY month ORDER BY sum(total_amount) DESC)
ORDER BY 1, 2
