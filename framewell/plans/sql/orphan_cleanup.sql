SELECT date, count(*) FILTER (has_video) AS rows_kept,
       count(*) FILTER (NOT has_video) AS rows_removed,
       count(DISTINCT (session_id, clip_id, tier)) FILTER (NOT has_video) AS clips_removed
FROM (SELECT *, $video_key IN (SELECT key FROM raw_objects) AS has_video FROM detections)
GROUP BY date
