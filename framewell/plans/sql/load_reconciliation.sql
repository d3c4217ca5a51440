WITH stored AS (
    SELECT 'raw/' || session_id || '/' || tier || '/' || clip_id || '.klv' AS key, count(*) AS n
    FROM detections
    GROUP BY ALL
), marks AS (SELECT DISTINCT key, true AS marked FROM ($ledger_entries))
SELECT key, size_bytes IS NOT NULL AS in_raw, marked IS NOT NULL AS in_ledger,
       coalesce(n, 0) AS catalog_rows,
       CASE WHEN NOT in_ledger THEN if(n > 0, 'unrecorded', 'pending')
            WHEN NOT in_raw THEN 'source_gone'
            WHEN n IS NULL AND size_bytes > 0 THEN 'rows_missing'
            ELSE 'ok' END AS finding
FROM ($clip_files) FULL JOIN marks USING (key) FULL JOIN stored USING (key)
