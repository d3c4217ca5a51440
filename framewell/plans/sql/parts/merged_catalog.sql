-- The catalog with the clip-days of `incoming` replaced.
FROM detections ANTI JOIN incoming USING (session_id, clip_id, tier, date)
UNION ALL
SELECT session_id, clip_id, tier, frame_id, timestamp, track_id, class_name, confidence,
       x1, y1, x2, y2, date
FROM incoming
