SELECT key, if(ends_with(key, '.klv'), 'video', 'clip_file') AS missing,
       if(ends_with(key, '.klv'), left(key, -4) || '.ts', left(key, -3) || '.klv') AS expected_key,
       modified_at
FROM raw_objects
WHERE regexp_full_match(key, 'raw/[^/]+/[^/]+/[^/]*\.(klv|ts)')
  AND expected_key NOT IN (SELECT key FROM raw_objects)
