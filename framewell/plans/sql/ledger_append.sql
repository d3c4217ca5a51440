SELECT key, count(*) AS marks, max(processed_at) AS processed_at
FROM ($ledger_entries)
GROUP BY key
UNION ALL
SELECT key, 1, TIMESTAMPTZ '2026-08-14 12:00:00+00'
FROM ($pending_files)
WHERE modified_at < TIMESTAMPTZ '2026-08-01 00:00:00+00'
