SELECT vendorid, received_at::DATE AS received_date, sum(deliveries)::BIGINT AS row_count, count(*) AS message_count,
       count(*) FILTER (NOT is_clean) AS unclean_count,
       count(*) FILTER (revision = 1 AND received_at > tpep_dropoff_datetime + INTERVAL 1 HOUR) AS late_count,
       4 * greatest(unclean_count, late_count) > message_count AS alert
FROM messages GROUP BY 1, 2
