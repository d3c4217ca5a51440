SELECT $summary_columns FROM detections WHERE class_name = 'person' GROUP BY ALL
