SELECT stage, date, count(*) AS detections
FROM (SELECT *, unnest([1, 2]) AS stage FROM detections)
WHERE date BETWEEN DATE '2026-07-01' AND DATE '2026-08-14'
  AND (stage = 2 OR timestamp < TIMESTAMPTZ '2026-08-01 12:00:00+00')
GROUP BY ALL
