SELECT location_id, latest.zone, latest.borough, latest.city,
       CASE WHEN listed.zone IS NULL THEN 'inserted'
            WHEN listed.zone = latest.zone AND listed.borough = latest.borough THEN 'unchanged'
            ELSE 'updated' END AS action
FROM valid_zone_names AS latest LEFT JOIN locations AS listed USING (location_id)
QUALIFY row_number() OVER (PARTITION BY location_id ORDER BY valid_from DESC NULLS LAST, revision_id DESC) = 1
