SELECT row_number() OVER (ORDER BY start) AS time_id, start::DATE AS pickup_date, year(start)::SMALLINT AS year,
       quarter(start)::SMALLINT AS quarter, month(start)::SMALLINT AS month, day(start)::SMALLINT AS day,
       hour(start)::SMALLINT AS hour, isodow(start)::SMALLINT AS day_of_week, isodow(start) > 5 AS is_weekend
FROM (SELECT DISTINCT date_trunc('hour', tpep_pickup_datetime) AS start FROM clean)
