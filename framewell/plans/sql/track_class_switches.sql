WITH labels AS (
    SELECT (session_id, clip_id, tier, track_id) AS track, frame_id,
           first(class_name ORDER BY confidence DESC, class_name) AS to_class
    FROM detections
    GROUP BY ALL
)
SELECT from_class, to_class, count(*) AS switches, count(DISTINCT track) AS tracks
FROM (SELECT *, lag(to_class) OVER (PARTITION BY track ORDER BY frame_id) AS from_class FROM labels)
WHERE from_class <> to_class
GROUP BY ALL
