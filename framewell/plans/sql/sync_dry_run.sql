SELECT key, session_id, tier, clip_stem,
       if(key IN (SELECT key FROM ($ledger_entries)), 'already_done', 'pending') AS status
FROM ($clip_files)
