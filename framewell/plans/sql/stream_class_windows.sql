WITH copies AS (
    SELECT *, time_bucket(INTERVAL 15 MINUTE, timezone('UTC', timestamp))
        - to_minutes(unnest([0, 15, 30, 45])) AS opens
    FROM detections
)
SELECT timezone('UTC', opens) AS window_start,
       timezone('UTC', opens + INTERVAL 1 HOUR) AS window_end, class_name, count(*) AS detections,
       count(*) FILTER (tier = 'near_misses') AS near_miss_rows, max(confidence) AS peak_confidence
FROM copies
GROUP BY ALL
