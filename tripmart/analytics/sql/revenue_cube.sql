SELECT month, borough, payment_category, vendor_name, count(*) AS trip_count,
       sum(total_amount)::DECIMAL(18, 2) AS total_revenue, sum(tip_amount)::DECIMAL(18, 2) AS total_tips,
       (round(100 * sum(fare_amount) / count(*)) / 100)::DECIMAL(18, 2) AS avg_fare_amount
FROM facts GROUP BY CUBE (month, borough, payment_category, vendor_name) HAVING count(*) > 0
