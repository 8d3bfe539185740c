WITH periods AS (
    SELECT year, quarter, month, day, bit_count(grouping(quarter, month, day)) AS height, count(*) AS trip_count,
           sum(total_amount) AS revenue, count(DISTINCT (pickup_location_id, dropoff_location_id)) AS route_count,
           min(pickup_date) AS first_day, max(pickup_date) AS last_day
    FROM facts GROUP BY year, ROLLUP (quarter, month, day)
)
SELECT own.year, own.quarter, own.month, own.day, ['day', 'month', 'quarter', 'year'][1 + own.height] AS rollup_level,
       own.trip_count, own.revenue::DECIMAL(18, 2) AS total_revenue, own.route_count,
       (round(1000000 * own.revenue / (100 * parent.revenue)) / 100)::DECIMAL(5, 2) AS parent_share_pct
FROM periods AS own
LEFT JOIN periods AS parent
       ON parent.height = own.height + 1 AND own.first_day BETWEEN parent.first_day AND parent.last_day
