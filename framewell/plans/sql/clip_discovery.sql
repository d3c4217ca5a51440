SELECT key, session_id, tier, clip_stem, size_bytes FROM ($clip_files)
