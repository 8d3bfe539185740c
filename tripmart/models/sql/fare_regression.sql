WITH moments AS (
    SELECT service_id, count(*) AS trip_count, avg(x) AS mean_x, avg(y) AS mean_y, avg(z) AS mean_z,
           var_pop(x) AS xx, var_pop(y) AS yy, covar_pop(x, y) AS xy, covar_pop(x, z) AS xz, covar_pop(y, z) AS yz,
           CASE WHEN xx * yy - xy * xy > 1e-12 * xx * yy THEN xx * yy - xy * xy END AS determinant
    FROM (SELECT service_id, trip_distance AS x, trip_duration AS y, fare_amount AS z FROM facts) GROUP BY service_id
),
tariffs AS (
    SELECT service_id, trip_count, (xz * yy - yz * xy) / determinant AS per_mile,
           (yz * xx - xz * xy) / determinant AS per_minute,
           mean_z - per_mile * mean_x - per_minute * mean_y AS base_fare
    FROM moments
)
SELECT service_id, trip_count, base_fare, per_mile, per_minute,
       sqrt(avg((fare_amount - base_fare - per_mile * trip_distance - per_minute * trip_duration) ** 2)) AS rmse
FROM tariffs JOIN facts USING (service_id) GROUP BY ALL
