SELECT class_name, tier, count(*) AS detections FROM detections GROUP BY ALL
