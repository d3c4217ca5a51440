WITH files AS ($clip_files), judged AS ($judged_packets), incoming AS ($winning_rows), days AS (
    SELECT $clip_day_columns FROM ($merged_catalog)
    WHERE date BETWEEN DATE '2026-07-10' AND DATE '2026-07-31'
    GROUP BY ALL
)
SELECT session_id, clip_id, tier, date,
       CASE WHEN in_file AND was_stored THEN 'replaced' WHEN in_file THEN 'added' ELSE 'kept' END
           AS outcome,
       detections, first_at, last_at
FROM days
NATURAL LEFT JOIN (SELECT DISTINCT session_id, clip_id, tier, date, true AS in_file FROM incoming)
NATURAL LEFT JOIN (
    SELECT DISTINCT session_id, clip_id, tier, date, true AS was_stored FROM detections
)
