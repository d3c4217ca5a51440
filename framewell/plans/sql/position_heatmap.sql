SELECT class_name, floor(x / 64)::INTEGER AS cell_x, floor(y / 64)::INTEGER AS cell_y,
       count(*) AS detections, count(*) FILTER (tier = 'near_misses') AS near_miss_rows,
       avg(confidence::DOUBLE) FILTER ($valid_confidence) AS mean_confidence
FROM ($boxes)
WHERE x >= 0 AND x < 1280 AND y >= 0 AND y < 720
GROUP BY ALL
