SELECT date, tier, count(*) AS detections, count(DISTINCT (session_id, clip_id)) AS clips,
       min(timestamp) AS first_at, max(timestamp) AS last_at
FROM detections
WHERE date BETWEEN DATE '2026-07-01' AND DATE '2026-08-14'
GROUP BY ALL
