SELECT class_name, count(*) AS detections FROM detections GROUP BY ALL
