SELECT 'dim_payment' AS table_name, count(*) AS row_count FROM payment_codes
UNION ALL SELECT 'dim_service', count(*) FROM vendor_codes
UNION ALL SELECT 'dim_pickup_location', count(*) FROM locations
UNION ALL SELECT 'dim_dropoff_location', count(*) FROM locations
UNION ALL SELECT 'dim_time', count(*) FROM {warehouse/load_dim_time}
UNION ALL SELECT 'fact_trip', count(*) FROM facts
