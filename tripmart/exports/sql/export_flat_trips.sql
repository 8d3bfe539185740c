SELECT month, pickup_date, hour, day_of_week, borough AS pickup_borough, zone AS pickup_zone, dropoff_borough,
       dropoff_zone, payment_type, payment_category, vendor_name, service_type, fare_amount, tip_amount, total_amount,
       trip_distance, passenger_count, trip_duration
FROM facts
