WITH months AS (
    SELECT month, count(*) AS trips FROM facts GROUP BY month
), segments AS (
    SELECT later.month, borough, earlier.trips AS all_before, later.trips AS all_after,
           CASE WHEN trip_distance >= 10 THEN '10+' WHEN trip_distance >= 5 THEN '5-10'
                WHEN trip_distance >= 3 THEN '3-5' WHEN trip_distance >= 1 THEN '1-3'
                ELSE '0-1' END || ' mi' AS trip_length_category,
           count(*) FILTER (facts.month < later.month) AS trips_before,
           count(*) FILTER (facts.month = later.month) AS trips_after,
           (100 * sum(if(facts.month < later.month, total_amount, 0)))::HUGEINT AS before,
           (100 * sum(if(facts.month = later.month, total_amount, 0)))::HUGEINT AS after
    FROM months AS earlier
    JOIN months AS later ON later.month = earlier.month + 1
    JOIN facts ON facts.month IN (earlier.month, later.month)
    GROUP BY ALL
), effects AS (
    SELECT *, before * (all_after - all_before) AS grown, after * trips_before - before * trips_after AS dearer,
           sign(grown) * ((2 * abs(grown) + all_before) // (2 * all_before)) AS volume,
           sign(dearer) * ((2 * abs(dearer) + trips_before) // (2 * greatest(trips_before, 1))) AS price
    FROM segments
)
SELECT month, borough, trip_length_category, trips_before, trips_after,
       (before::BIGINT * 0.01)::DECIMAL(18, 2) AS revenue_before,
       (after::BIGINT * 0.01)::DECIMAL(18, 2) AS revenue_after,
       (volume::BIGINT * 0.01)::DECIMAL(18, 2) AS volume_effect,
       ((after - before - volume - price)::BIGINT * 0.01)::DECIMAL(18, 2) AS mix_effect,
       (price::BIGINT * 0.01)::DECIMAL(18, 2) AS price_effect
FROM effects
