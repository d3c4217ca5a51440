WITH records AS (
    SELECT *, min(feed_id) OVER (
        PARTITION BY session_id, clip_id, tier, frame_id, timestamp, track_id, class_name,
                     confidence, bbox
    ) AS original
    FROM ($judged_feed)
)
SELECT timezone('UTC', date_trunc('hour', timezone('UTC', received_at))) AS hour_start,
       count(*) AS received, count(*) FILTER (NOT loadable) AS rejected,
       count(*) FILTER (loadable AND epoch_us(received_at) - epoch_us(instant) > 600000000) AS late,
       count(*) FILTER (loadable AND feed_id > original) AS resent
FROM records
GROUP BY ALL
