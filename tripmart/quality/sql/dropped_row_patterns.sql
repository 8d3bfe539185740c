WITH patterns AS (
    SELECT 127 - grouping(source_file, vendorid, store_and_fwd_flag, payment_type, pulocationid, dolocationid, hour)
               AS fixed,
           source_file, vendorid, store_and_fwd_flag, payment_type, pulocationid, dolocationid, hour,
           count(*) AS row_count, count(*) FILTER (NOT is_clean) AS dropped_count
    FROM (SELECT *, hour(tpep_pickup_datetime)::SMALLINT AS hour FROM judged WHERE channel = 'file')
    GROUP BY CUBE (source_file, vendorid, store_and_fwd_flag, payment_type, pulocationid, dolocationid, hour)
), standing_out AS (
    SELECT p.*, p.dropped_count * total.row_count AS observed, p.row_count * total.dropped_count AS expected
    FROM patterns AS p, (FROM patterns WHERE fixed = 0) AS total
    WHERE observed >= 2 * expected AND p.dropped_count >= 10 AND 1000 * p.dropped_count >= total.dropped_count
)
SELECT concat_ws(',', if(fixed & 64 > 0, 'source_file', NULL), if(fixed & 32 > 0, 'vendorid', NULL),
                 if(fixed & 16 > 0, 'store_and_fwd_flag', NULL), if(fixed & 8 > 0, 'payment_type', NULL),
                 if(fixed & 4 > 0, 'pulocationid', NULL), if(fixed & 2 > 0, 'dolocationid', NULL),
                 if(fixed & 1 > 0, 'hour', NULL)) AS attributes,
       * EXCLUDE (fixed, observed, expected),
       ((200 * observed + expected) // (2 * expected) * 0.01)::DECIMAL(18, 2) AS lift
FROM standing_out AS p
WHERE NOT EXISTS (
    FROM standing_out AS part
    WHERE part.fixed < p.fixed AND part.fixed & p.fixed = part.fixed
      AND (part.fixed & 64 = 0 OR part.source_file IS NOT DISTINCT FROM p.source_file)
      AND (part.fixed & 32 = 0 OR part.vendorid IS NOT DISTINCT FROM p.vendorid)
      AND (part.fixed & 16 = 0 OR part.store_and_fwd_flag IS NOT DISTINCT FROM p.store_and_fwd_flag)
      AND (part.fixed & 8 = 0 OR part.payment_type IS NOT DISTINCT FROM p.payment_type)
      AND (part.fixed & 4 = 0 OR part.pulocationid IS NOT DISTINCT FROM p.pulocationid)
      AND (part.fixed & 2 = 0 OR part.dolocationid IS NOT DISTINCT FROM p.dolocationid)
      AND (part.fixed & 1 = 0 OR part.hour IS NOT DISTINCT FROM p.hour)
)
