SELECT (3 - bit_count(grouping(date, tier, class_name)))::INTEGER AS depth, date, tier, class_name,
       count(*) AS detections, count(DISTINCT (session_id, clip_id, tier)) AS clips,
       count(DISTINCT session_id) AS sessions
FROM detections
GROUP BY ROLLUP (date, tier, class_name)
HAVING count(*) > 0
