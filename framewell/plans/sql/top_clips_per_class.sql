WITH peaks AS (
    FROM detections
    WHERE $valid_confidence
    QUALIFY 1 = row_number() OVER (
        PARTITION BY class_name, session_id, clip_id, tier ORDER BY confidence DESC, frame_id
    )
)
SELECT class_name, tier,
       row_number() OVER (
           PARTITION BY class_name, tier ORDER BY confidence DESC, session_id, clip_id
       )::INTEGER AS place,
       session_id, clip_id, confidence AS peak_confidence, frame_id, $video_key AS ts_key
FROM peaks
QUALIFY place <= 10
