WITH winners AS (
    FROM valid_zone_names
    QUALIFY row_number() OVER (PARTITION BY location_id, valid_from ORDER BY revision_id DESC) = 1
),
changes AS (
    FROM winners
    QUALIFY [zone, borough] IS DISTINCT FROM
            lag([zone, borough]) OVER (PARTITION BY location_id ORDER BY valid_from NULLS FIRST)
)
SELECT location_id, (row_number() OVER in_order)::INTEGER AS version, zone, borough, valid_from,
       lead(valid_from) OVER in_order AS valid_to, valid_to IS NULL AS is_current
FROM changes
WINDOW in_order AS (PARTITION BY location_id ORDER BY valid_from NULLS FIRST)
