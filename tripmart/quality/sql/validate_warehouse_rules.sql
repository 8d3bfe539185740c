WITH roles AS (SELECT unnest(['dim_pickup_location', 'dim_dropoff_location']) AS table_name)
SELECT 'fact_trip' AS table_name, rule, (SELECT count(*) FROM clean) AS checked_rows,
       (SELECT count(*) FROM clean WHERE rule IN breaches) AS violations
FROM (SELECT unnest(['pickup_location_fk', 'dropoff_location_fk', 'payment_fk', 'service_fk',
                     'fare_positive', 'total_positive', 'distance_positive', 'amount_range']) AS rule)
UNION ALL FROM roles, (
    SELECT 'id_positive', count(*), count(*) FILTER (location_id <= 0) FROM locations
    UNION ALL SELECT 'zone_length', count(*), count(*) FILTER (length(zone) > 120) FROM locations
    UNION ALL SELECT 'borough_length', count(*), count(*) FILTER (length(borough) > 80) FROM locations)
UNION ALL SELECT 'dim_payment', 'text_length', count(*),
                 count(*) FILTER (length(payment_type) > 40 OR length(payment_category) > 40) FROM payment_codes
UNION ALL SELECT 'dim_service', 'text_length', count(*),
                 count(*) FILTER (length(vendor_name) > 80 OR length(service_type) > 40) FROM vendor_codes
