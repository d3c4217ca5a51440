SELECT $summary_columns FROM detections GROUP BY ALL
