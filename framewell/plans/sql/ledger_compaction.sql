SELECT key, max(processed_at) AS processed_at FROM ($ledger_entries) GROUP BY key
