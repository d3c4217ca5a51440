WITH pauses AS (
    SELECT *, epoch_us(timestamp)
        - lag(epoch_us(timestamp)) OVER (PARTITION BY session_id ORDER BY timestamp) AS pause
    FROM detections
), numbered AS (
    SELECT *, count(*) FILTER (pause >= 30000000)
        OVER (PARTITION BY session_id ORDER BY timestamp) AS burst
    FROM pauses
)
SELECT session_id, min(timestamp) AS started_at, max(timestamp) AS ended_at,
       count(*) AS detections, count(DISTINCT (clip_id, tier)) AS clips
FROM numbered
GROUP BY session_id, burst
