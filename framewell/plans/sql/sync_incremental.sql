WITH files AS ($pending_files), judged AS ($judged_packets), verdicts AS (
    SELECT key, file_fault, count(*) AS packets FROM judged GROUP BY ALL
), stored AS (
    SELECT key, count(*) AS rows_stored, count(DISTINCT (session_id, clip_id, date)) AS clip_days
    FROM ($winning_rows)
    GROUP BY key
)
SELECT key,
       CASE WHEN key NOT IN (SELECT key FROM files) THEN 'already_done'
            WHEN content IS NULL THEN 'unavailable'
            WHEN file_fault IS NOT NULL THEN 'failed'
            WHEN packets IS NULL THEN 'empty'
            ELSE 'loaded' END AS status,
       if(file_fault IS NULL, coalesce(packets, 0), 0) AS packets,
       coalesce(rows_stored, 0) AS rows_stored, coalesce(clip_days, 0) AS clip_days
FROM ($clip_files) LEFT JOIN verdicts USING (key) LEFT JOIN stored USING (key)
