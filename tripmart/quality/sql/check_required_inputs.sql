SELECT file_name,
       CASE WHEN period_start IS NULL THEN 'unexpected' WHEN size IS NULL THEN 'missing' ELSE 'present' END AS status,
       coalesce(size, 0) AS row_count
FROM trip_files
FULL JOIN (SELECT source_file AS file_name, count(*) AS size FROM raw_trips GROUP BY ALL) USING (file_name)
