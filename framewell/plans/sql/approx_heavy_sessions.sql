SELECT session_id, class_name, count(*) AS detections, sum(count(*)) OVER ()::BIGINT AS total_rows
FROM detections
GROUP BY session_id, class_name
QUALIFY 200 * count(*) >= total_rows
