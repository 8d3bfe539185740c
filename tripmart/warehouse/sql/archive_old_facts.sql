SELECT if(pickup_date < '2024-02-01', 'archive', 'live') AS store, source_file, pickup_date, count(*) AS trip_count,
       sum(total_amount)::DECIMAL(18, 2) AS total_revenue, min(time_id) AS first_time_id, max(time_id) AS last_time_id
FROM facts JOIN {warehouse/load_dim_time} USING (pickup_date, hour)
GROUP BY ALL
