SELECT year, quarter, borough AS pickup_borough, dropoff_borough, payment_category, service_type,
       count(*) AS trip_count, sum(total_amount)::DECIMAL(18, 2) AS total_revenue,
       sum(passenger_count)::BIGINT AS passengers
FROM facts WHERE day_type = 'Weekend' AND borough <> dropoff_borough
GROUP BY ALL
