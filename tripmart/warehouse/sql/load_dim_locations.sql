SELECT unnest(['pickup', 'dropoff']) AS role, * FROM locations
