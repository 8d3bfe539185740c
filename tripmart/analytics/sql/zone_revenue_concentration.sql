SELECT pickup_location_id, revenue::DECIMAL(18, 2) AS total_revenue,
       (row_number() OVER richest_first)::INTEGER AS revenue_order,
       (round(1000000 * revenue / (100 * sum(revenue) OVER ())) / 100)::DECIMAL(5, 2) AS share_pct,
       (round(1000000 * sum(revenue) OVER richest_first / (100 * sum(revenue) OVER ())) / 100)::DECIMAL(5, 2)
           AS cumulative_pct,
       5 * (sum(revenue) OVER richest_first - revenue) < 4 * sum(revenue) OVER () AS in_core
FROM (SELECT pickup_location_id, sum(total_amount) AS revenue FROM facts GROUP BY ALL)
WINDOW richest_first AS (ORDER BY revenue DESC, pickup_location_id)
