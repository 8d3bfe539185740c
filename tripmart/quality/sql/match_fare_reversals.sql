WITH numbered AS (
    SELECT vendorid, tpep_pickup_datetime AS pickup, tpep_dropoff_datetime AS dropoff, pulocationid, dolocationid,
           abs(fare) AS size, is_clean,
           row_number() OVER (PARTITION BY vendorid, pickup, dropoff, pulocationid, dolocationid, size, is_clean)
               AS turn
    FROM screened
    WHERE channel = 'file' AND (is_clean OR fare_amount < 0 AND fare_amount > -500 AND 'pickup_period' NOT IN failures)
)
SELECT vendorid, month(pickup)::SMALLINT AS month, count(*) AS reversal_count, count(charge.size) AS matched_count,
       coalesce(sum(charge.size), 0)::DECIMAL(18, 2) AS matched_fares
FROM (FROM numbered WHERE NOT is_clean) AS refund
LEFT JOIN (FROM numbered WHERE is_clean) AS charge
    USING (vendorid, pickup, dropoff, pulocationid, dolocationid, size, turn)
GROUP BY ALL
