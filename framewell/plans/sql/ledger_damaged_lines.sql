SELECT file_key, line_no, line FROM ($ledger_lines) WHERE key IS NULL
