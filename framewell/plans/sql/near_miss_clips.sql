SELECT $summary_columns FROM detections WHERE $last_weeks_near_miss GROUP BY ALL
