WITH pauses AS (
    SELECT *, epoch_us(started_at) - max(epoch_us(ended_at)) OVER (
        PARTITION BY session_id ORDER BY started_at
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS pause
    FROM ($clip_spans)
), numbered AS (
    SELECT *, count(*) FILTER (pause IS NULL OR pause > 300000000)
        OVER (PARTITION BY session_id ORDER BY started_at)::INTEGER AS episode_no
    FROM pauses
)
SELECT session_id, episode_no, min(started_at) AS started_at, max(ended_at) AS ended_at,
       count(*) AS clips, count(*) FILTER (tier = 'near_misses') AS near_miss_clips,
       sum(detections)::BIGINT AS detections
FROM numbered
GROUP BY ALL
