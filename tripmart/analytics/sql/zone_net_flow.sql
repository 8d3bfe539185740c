SELECT location_id, hour, coalesce(leaving, 0) AS departures, coalesce(coming, 0) AS arrivals,
       arrivals - departures AS net_arrivals
FROM (SELECT pickup_location_id AS location_id, hour, count(*) AS leaving FROM facts GROUP BY ALL)
FULL JOIN (SELECT dropoff_location_id AS location_id, hour(dropoff_at)::SMALLINT AS hour, count(*) AS coming
           FROM facts GROUP BY ALL) USING (location_id, hour)
