WITH cells AS (
    SELECT service_id, date_trunc('month', pickup_date)::DATE AS own_month, measure, value
    FROM facts UNPIVOT (value FOR measure IN (fare_amount, trip_distance, trip_duration, passenger_count))
),
compared AS (
    SELECT *, unnest([own_month, (own_month + INTERVAL 1 MONTH)::DATE]) AS month_start FROM cells
),
gaps AS (
    SELECT service_id, month_start, measure,
           count(*) FILTER (own_month = month_start) OVER whole AS trip_count,
           count(*) FILTER (own_month < month_start) OVER whole AS previous_trip_count,
           abs(count(*) FILTER (own_month = month_start) OVER so_far / trip_count
               - count(*) FILTER (own_month < month_start) OVER so_far / previous_trip_count) AS largest_gap,
           value::DECIMAL(10, 2) AS at_value
    FROM compared
    WINDOW whole AS (PARTITION BY service_id, month_start, measure), so_far AS (whole ORDER BY value)
)
FROM gaps WHERE trip_count > 0 AND previous_trip_count > 0
QUALIFY row_number() OVER (PARTITION BY service_id, month_start, measure ORDER BY largest_gap DESC, at_value) = 1
