SELECT $summary_columns
FROM detections
WHERE tier = 'hits' AND class_name = 'car' AND timestamp >= TIMESTAMPTZ '2026-07-15 12:00:00+00'
GROUP BY ALL
