WITH refunds AS (
    SELECT DISTINCT vendorid AS service_id, tpep_pickup_datetime AS pickup_at, tpep_dropoff_datetime AS dropoff_at,
           pulocationid AS pickup_location_id, dolocationid AS dropoff_location_id, -fare AS fare_amount,
           true AS is_refunded
    FROM screened WHERE channel = 'file' AND screened.fare_amount < 0 AND screened.fare_amount > -500
),
kinds AS (
    SELECT service_id, month, total_amount,
           CASE WHEN row_number() OVER same_ride > 1 THEN 'repeated' WHEN is_refunded THEN 'refunded' ELSE 'net' END
               AS kind
    FROM facts
    LEFT JOIN refunds USING (service_id, pickup_at, dropoff_at, pickup_location_id, dropoff_location_id, fare_amount)
    WINDOW same_ride AS (
        PARTITION BY service_id, pickup_at, dropoff_at, pickup_location_id, dropoff_location_id, fare_amount
        ORDER BY total_amount DESC)
)
SELECT service_id, month, count(*) AS trip_count, count(*) FILTER (kind = 'net') AS net_trips,
       sum(total_amount)::DECIMAL(18, 2) AS total_revenue,
       sum(if(kind = 'repeated', total_amount, 0))::DECIMAL(18, 2) AS repeated_revenue,
       sum(if(kind = 'refunded', total_amount, 0))::DECIMAL(18, 2) AS refunded_revenue,
       sum(if(kind = 'net', total_amount, 0))::DECIMAL(18, 2) AS net_revenue
FROM kinds GROUP BY ALL
