WITH routes AS (
    SELECT pickup_location_id, dropoff_location_id, list_sort(list(fare_amount))[(count(*) + 3) // 4] AS q1_fare,
           list_sort(list(fare_amount))[(3 * count(*) + 3) // 4] AS q3_fare
    FROM facts GROUP BY ALL HAVING count(*) >= 10
)
SELECT pickup_at AS tpep_pickup_datetime, pickup_location_id, dropoff_location_id, service_id, fare_amount,
       trip_distance, q1_fare, q3_fare,
       CASE WHEN fare_amount > q3_fare + 3 * (q3_fare - q1_fare) THEN 'high'
            WHEN fare_amount < q1_fare - 3 * (q3_fare - q1_fare) THEN 'low' END AS direction
FROM facts JOIN routes USING (pickup_location_id, dropoff_location_id)
WHERE direction IS NOT NULL
