SELECT $summary_columns
FROM detections
WHERE timestamp >= TIMESTAMPTZ '2026-07-10 12:00:00+00'
  AND timestamp < TIMESTAMPTZ '2026-07-20 12:00:00+00'
GROUP BY ALL
