SELECT session_id, clip_id, count(*) AS detections, max(confidence) AS peak_confidence,
       min(timestamp) AS started_at
FROM detections
WHERE tier = 'near_misses' AND date >= DATE '2026-08-07'
GROUP BY ALL
