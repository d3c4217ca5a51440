SELECT split_part(key, '/', 2) AS session_id,
       CASE WHEN regexp_full_match(key, 'raw/[^/]+/[^/]+/[^/]*\.klv') THEN 'clip'
            WHEN regexp_full_match(key, 'raw/[^/]+/[^/]+/[^/]*\.ts') THEN 'video'
            ELSE 'other' END AS kind,
       count(*) AS objects, sum(size_bytes)::BIGINT AS total_bytes,
       count(*) FILTER (expired) AS expired_objects,
       sum(if(expired, size_bytes, 0))::BIGINT AS expired_bytes, max(modified_at) AS last_upload
FROM (SELECT *, modified_at < TIMESTAMPTZ '2026-07-15 12:00:00+00' AS expired FROM raw_objects)
WHERE starts_with(key, 'raw/')
GROUP BY ALL
