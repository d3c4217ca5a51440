FROM detections ORDER BY ALL LIMIT 100
