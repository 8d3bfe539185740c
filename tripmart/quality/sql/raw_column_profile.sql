WITH cells AS (
    SELECT source_file, column_name, value, CASE WHEN isfinite(value) THEN value + 0 END AS finite
    FROM raw_trips UNPIVOT INCLUDE NULLS (value FOR column_name IN (
        passenger_count, trip_distance, fare_amount, surcharge_amount, tip_amount, tolls_amount, total_amount))
)
SELECT source_file, column_name, count(*) AS row_count, count(*) - count(value) AS null_count,
       count(*) FILTER (isnan(value)) AS nan_count, count(*) FILTER (isinf(value)) AS infinite_count,
       count(*) FILTER (finite < 0) AS negative_count, count(*) FILTER (finite = 0) AS zero_count,
       count(DISTINCT finite) AS distinct_count, min(finite) AS min_value,
       list_sort(list(finite), 'ASC', 'NULLS LAST')[(count(finite) + 1) // 2] AS median_value, max(finite) AS max_value
FROM cells GROUP BY ALL
