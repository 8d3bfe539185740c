SELECT column_name, code, count(*) AS trip_count, min(pickup) AS first_pickup, max(pickup) AS last_pickup
FROM (SELECT tpep_pickup_datetime AS pickup, breaches,
             unnest(['pulocationid', 'dolocationid', 'payment_type', 'vendorid']) AS column_name,
             unnest([pulocationid, dolocationid, payment_type, vendorid]) AS code,
             unnest(['pickup_location_fk', 'dropoff_location_fk', 'payment_fk', 'service_fk']) AS rule
      FROM clean)
WHERE rule IN breaches GROUP BY ALL
