SELECT month, pickup_date, hour,
       ['hour', 'day_total', 'month_total', 'grand_total'][1 + bit_count(grouping(month, pickup_date, hour))]
           AS rollup_level,
       count(*) AS trip_count
FROM facts GROUP BY ROLLUP (month, pickup_date, hour)
ORDER BY 1, 2, 3
