SELECT 1 AS stage_number, 'clean' AS stage, (SELECT count(*) FROM raw_trips) AS rows_in, count(*) AS rows_out FROM clean
UNION ALL SELECT 2, 'load', (SELECT count(*) FROM clean), count(*) FROM facts
UNION ALL SELECT 3, 'export', (SELECT count(*) FROM facts), sum(row_count)::BIGINT FROM {exports/export_olap_results}
