WITH feed AS (
    SELECT trip_ref, revision, message_id, received_at::DATE AS received_date, is_fact, total,
           tpep_pickup_datetime::DATE AS pickup_date
    FROM screened WHERE channel = 'feed'
), closes AS (
    SELECT DISTINCT received_date AS as_of_date FROM feed
), standing AS (
    FROM closes JOIN feed ON received_date <= as_of_date
    QUALIFY row_number() OVER (PARTITION BY as_of_date, trip_ref ORDER BY revision DESC, message_id DESC) = 1
), figures AS (
    SELECT pickup_date, as_of_date, count(total) AS trip_count, coalesce(sum(total), 0)::DECIMAL(18, 2) AS total_revenue
    FROM (SELECT DISTINCT pickup_date FROM feed WHERE is_fact) CROSS JOIN closes
    LEFT JOIN (FROM standing WHERE is_fact) USING (pickup_date, as_of_date)
    GROUP BY ALL
)
SELECT *, trip_count - lag(trip_count, 1, 0) OVER by_close AS trip_change,
       (total_revenue - lag(total_revenue, 1, 0) OVER by_close)::DECIMAL(18, 2) AS revenue_change
FROM figures
WINDOW by_close AS (PARTITION BY pickup_date ORDER BY as_of_date)
QUALIFY trip_change <> 0 OR revenue_change <> 0
