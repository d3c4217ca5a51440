SELECT session_id, clip_id, tier, min(timestamp) AS started_at, max(timestamp) AS ended_at,
       count(*) AS detections
FROM detections
GROUP BY ALL
