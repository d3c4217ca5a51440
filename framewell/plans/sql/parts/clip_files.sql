-- The clip files under raw/, with their keys taken apart.
SELECT *, split_part(key, '/', 2) AS session_id, split_part(key, '/', 3) AS tier,
       left(split_part(key, '/', 4), -4) AS clip_stem
FROM raw_objects
WHERE regexp_full_match(key, 'raw/[^/]+/[^/]+/[^/]*\.klv')
