WITH files AS ($pending_files), judged AS ($judged_packets), incoming AS ($winning_rows),
counts AS (
    SELECT (SELECT count(*) FROM ($clip_files)) AS listed,
           count(*) AS pending,
           count(*) FILTER (
               content IS NULL OR key IN (SELECT key FROM judged WHERE fault IS NOT NULL)
           ) AS rejected,
           (SELECT count(DISTINCT (session_id, clip_id, tier, date)) FROM incoming) AS written,
           (SELECT count(*) FROM ($merged_catalog)) AS catalog_rows
    FROM files
)
SELECT 1 AS pass_no, pending - rejected AS processed, listed - pending AS already_done, rejected,
       written AS clip_days_written, catalog_rows
FROM counts
UNION ALL
SELECT 2, 0, listed - rejected, rejected, 0, catalog_rows FROM counts
