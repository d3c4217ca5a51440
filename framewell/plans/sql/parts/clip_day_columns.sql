session_id, clip_id, tier, date, count(*) AS detections,
min(timestamp) AS first_at, max(timestamp) AS last_at
