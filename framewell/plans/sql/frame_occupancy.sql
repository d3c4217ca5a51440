WITH frames AS (
    SELECT session_id, clip_id, tier, frame_id, count(DISTINCT track_id) AS objects
    FROM detections
    GROUP BY ALL
)
SELECT session_id, clip_id, tier, max(objects) AS peak_objects,
       first(frame_id ORDER BY objects DESC, frame_id) AS peak_frame,
       sum(objects) / (max(frame_id)::BIGINT - min(frame_id) + 1) AS mean_objects,
       $video_key AS ts_key
FROM frames
GROUP BY ALL
