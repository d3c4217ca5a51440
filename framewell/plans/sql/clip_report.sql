WITH clips AS (
    SELECT $summary_columns
    FROM detections
    WHERE timestamp >= TIMESTAMPTZ '2026-07-15 12:00:00+00'
    GROUP BY ALL
)
SELECT session_id, clip_id, tier, started_at, format(
    '{} UTC  {}  peak={:.2f}  n={:<4}  [{}]  {}',
    strftime(timezone('UTC', started_at), '%Y-%m-%d %H:%M:%S'),
    tier || repeat(' ', 11 - length(tier)), peak_confidence::DOUBLE, detections,
    array_to_string(classes, ','), ts_key
) AS line
FROM clips
