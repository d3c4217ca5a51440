WITH frames AS (
    SELECT session_id, clip_id, tier, frame_id, epoch_us(min(timestamp)) AS micros
    FROM detections
    GROUP BY ALL
), steps AS (
    SELECT *, frame_id - lag(frame_id) OVER clip AS advance,
           micros - lag(micros) OVER clip AS elapsed
    FROM frames
    WINDOW clip AS (PARTITION BY session_id, clip_id, tier ORDER BY frame_id)
)
SELECT session_id, clip_id, tier, count(*) AS frames,
       max(frame_id) - min(frame_id) - count(*) + 1 AS skipped_frames,
       coalesce(max(advance) - 1, 0)::BIGINT AS longest_skip,
       count(*) FILTER (elapsed < 0) AS backward_steps,
       sum(advance) FILTER (elapsed > 0) / (sum(elapsed) FILTER (elapsed > 0) / 1e6)
           AS frames_per_second
FROM steps
GROUP BY session_id, clip_id, tier
