WITH texts AS (FROM ($ledger_lines) WHERE key IS NOT NULL)
SELECT key, instant AS processed_at FROM ($read_times)
