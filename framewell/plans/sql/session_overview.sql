SELECT session_id, min(timestamp) AS started_at, max(timestamp) AS ended_at,
       count(*) AS detections, count(DISTINCT (clip_id, tier)) AS clips,
       count(DISTINCT clip_id) FILTER (tier = 'near_misses') / clips AS near_miss_share,
       count(DISTINCT (clip_id, tier, track_id)) AS tracks, count(DISTINCT date) AS active_days,
       first(class_name ORDER BY class_rows DESC, class_name) AS top_class
FROM (SELECT *, count(*) OVER (PARTITION BY session_id, class_name) AS class_rows FROM detections)
GROUP BY session_id
