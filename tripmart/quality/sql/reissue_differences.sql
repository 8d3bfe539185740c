SELECT * EXCLUDE (is_new), count(*) FILTER (NOT is_new) AS copies_before, count(*) FILTER (is_new) AS copies_after
FROM (SELECT *, false AS is_new FROM raw_trips WHERE source_file IN (SELECT source_file FROM trip_reissues)
      UNION ALL SELECT *, true FROM trip_reissues)
GROUP BY ALL HAVING copies_before <> copies_after
