SELECT session_id, clip_id, tier, track_id, count(*) AS detections,
       count(DISTINCT frame_id) AS frames, min(frame_id) AS first_frame,
       max(frame_id) AS last_frame, min(timestamp) AS started_at, max(timestamp) AS ended_at,
       first(class_name ORDER BY class_rows DESC, class_name) AS main_class,
       max(confidence) FILTER ($valid_confidence) AS best_confidence,
       first(frame_id ORDER BY confidence DESC, frame_id) FILTER ($valid_confidence) AS best_frame
FROM (
    SELECT *, count(*) OVER (PARTITION BY session_id, clip_id, tier, track_id, class_name)
        AS class_rows
    FROM detections
)
GROUP BY ALL
