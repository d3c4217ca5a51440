SELECT date, class_name, count(*) AS detections, count(DISTINCT session_id) AS sessions
FROM detections
WHERE class_name IN ('person', 'cart, ''flat''') AND (isnan(confidence) OR confidence >= 0.5)
  AND timestamp >= TIMESTAMPTZ '2026-07-20 12:00:00+00'
GROUP BY ALL
