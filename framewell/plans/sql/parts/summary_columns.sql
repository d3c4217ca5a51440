session_id, clip_id, tier, min(timestamp) AS started_at, max(timestamp) AS ended_at,
count(*) AS detections, max(confidence) AS peak_confidence,
list_sort(list(DISTINCT class_name)) AS classes, $video_key AS ts_key
