WITH ranks AS (
    SELECT pickup_location_id, month, borough, zone, sum(total_amount)::DECIMAL(18, 2) AS total_revenue,
           rank() OVER (PARTITION BY borough, month ORDER BY sum(total_amount) DESC) AS revenue_rank
    FROM facts GROUP BY 1, 2, 3, 4
)
SELECT own.*, earlier.revenue_rank AS previous_rank, earlier.revenue_rank - own.revenue_rank AS rank_gain
FROM ranks AS own
LEFT JOIN ranks AS earlier ON earlier.pickup_location_id = own.pickup_location_id AND earlier.month = own.month - 1
