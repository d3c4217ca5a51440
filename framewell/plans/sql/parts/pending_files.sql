FROM ($clip_files) ANTI JOIN ($ledger_entries) USING (key)
