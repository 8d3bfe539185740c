SELECT if(source_file IS NULL, 'total', 'file') AS report_level, source_file, count(*) AS rows_before,
       count(*) FILTER (is_clean) AS rows_after, rows_before - rows_after AS rows_dropped,
       (round(1000 * rows_dropped / nullif(rows_before, 0)) / 10)::DECIMAL(4, 1) AS dropped_pct
FROM judged WHERE channel = 'file'
GROUP BY ROLLUP (source_file)
