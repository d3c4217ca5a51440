SELECT key, count(*) AS marks, min(processed_at) AS first_processed_at,
       max(processed_at) AS last_processed_at
FROM ($ledger_entries)
GROUP BY key
