SELECT quarter, month,
       ['month', 'quarter_total', 'grand_total'][1 + bit_count(grouping(quarter, month))] AS rollup_level,
       count(*) AS trip_count, sum(total_amount)::DECIMAL(18, 2) AS total_revenue,
       (round(100 * sum(total_amount) / trip_count) / 100)::DECIMAL(18, 2) AS avg_total_amount
FROM facts GROUP BY ROLLUP (quarter, month)
ORDER BY 1, 2
