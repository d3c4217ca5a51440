WITH files AS (
    FROM ($clip_files)
    JOIN (SELECT key, max(processed_at) AS processed_at FROM ($ledger_entries) GROUP BY key)
        USING (key)
    WHERE modified_at > processed_at
), judged AS ($judged_packets), incoming AS ($winning_rows), won AS (
    SELECT DISTINCT key, session_id, clip_id, tier, date FROM incoming
)
SELECT key, modified_at, processed_at,
       CASE WHEN content IS NULL THEN 'unavailable'
            WHEN key IN (SELECT key FROM judged WHERE fault IS NOT NULL) THEN 'failed'
            WHEN octet_length(content) = 0 THEN 'empty'
            ELSE 'reloaded' END AS status,
       (SELECT count(*) FROM incoming WHERE incoming.key = files.key) AS rows_stored,
       (SELECT count(*) FROM won JOIN detections USING (session_id, clip_id, tier, date)
        WHERE won.key = files.key) AS rows_replaced
FROM files
