WITH flows AS (
    SELECT borough AS pickup_borough, dropoff_borough, count(*) AS trips, sum(fare_amount) AS fares,
           sum(trip_duration) AS minutes, sum(count(*)) OVER (PARTITION BY borough) AS from_origin
    FROM facts GROUP BY 1, 2
)
SELECT there.pickup_borough, there.dropoff_borough, there.trips AS trip_count, coalesce(back.trips, 0) AS return_count,
       (round(10000 * there.trips / there.from_origin) / 100)::DECIMAL(5, 2) AS origin_share_pct,
       (round(100 * there.fares / there.trips) / 100)::DECIMAL(18, 2) AS avg_fare_amount,
       (round(100 * there.minutes / there.trips) / 100)::DECIMAL(18, 2) AS avg_trip_duration
FROM flows AS there
LEFT JOIN flows AS back ON back.pickup_borough = there.dropoff_borough AND back.dropoff_borough = there.pickup_borough
