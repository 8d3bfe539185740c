SELECT hour, count(*) FILTER (day_of_week = 1) AS monday, count(*) FILTER (day_of_week = 2) AS tuesday,
       count(*) FILTER (day_of_week = 3) AS wednesday, count(*) FILTER (day_of_week = 4) AS thursday,
       count(*) FILTER (day_of_week = 5) AS friday, count(*) FILTER (day_of_week = 6) AS saturday,
       count(*) FILTER (day_of_week = 7) AS sunday
FROM facts GROUP BY ALL
ORDER BY 1
