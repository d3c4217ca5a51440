SELECT session_id, clip_id, tier, track_id, min(timestamp) AS entered_at,
       max(timestamp) AS last_seen_at, count(*) AS detections, $video_key AS ts_key
FROM ($boxes)
WHERE x >= 320 AND x < 960 AND y >= 360 AND y < 720
GROUP BY ALL
HAVING epoch_us(last_seen_at) - epoch_us(entered_at) >= 2000000
