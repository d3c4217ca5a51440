WITH sightings AS (
    SELECT class_name, timezone('UTC', min(timestamp)) AS seen_at
    FROM detections
    GROUP BY session_id, clip_id, tier, track_id, class_name
)
SELECT class_name, isodow(seen_at)::INTEGER AS iso_weekday, hour(seen_at)::INTEGER AS hour_of_day,
       count(*) AS sightings,
       count(*) / sum(count(*)) OVER (PARTITION BY class_name) AS class_share
FROM sightings
GROUP BY 1, 2, 3
