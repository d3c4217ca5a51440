'raw/' || session_id || '/' || tier || '/' || clip_id || '.ts'
