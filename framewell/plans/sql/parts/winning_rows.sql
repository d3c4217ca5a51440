-- The catalog rows of the sound files in `judged`, each clip-day from its greatest key.
SELECT key, session_id, clip_id, tier, frame_id::INTEGER AS frame_id, instant AS timestamp,
       track_id, class_name, confidence::FLOAT AS confidence, x1::FLOAT AS x1, y1::FLOAT AS y1,
       x2::FLOAT AS x2, y2::FLOAT AS y2, date
FROM judged
WHERE file_fault IS NULL
QUALIFY key = max(key) OVER (PARTITION BY session_id, clip_id, tier, date)
