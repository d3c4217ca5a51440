SELECT asked_at, date, count(*) AS detections
FROM (
    VALUES (TIMESTAMPTZ '2026-08-12 23:59:59+00'), ('2026-08-13 00:00:00+00'), ('2026-08-16 12:00:00+00')
) AS clock (asked_at)
JOIN detections ON date BETWEEN DATE '2026-07-01' AND (asked_at AT TIME ZONE 'UTC')::DATE
GROUP BY ALL
