WITH calendar AS (
    SELECT class_name, DATE '2026-06-26' + unnest(range(49))::INTEGER AS date
    FROM (SELECT DISTINCT class_name FROM detections)
), daily AS (
    SELECT class_name, date, count(tier) AS clips
    FROM calendar
    NATURAL LEFT JOIN (SELECT DISTINCT class_name, date, session_id, clip_id, tier FROM detections)
    GROUP BY ALL
), sums AS (
    SELECT *, sum(clips) OVER fortnight AS total, sum(clips * clips) OVER fortnight AS squares
    FROM daily
    WINDOW fortnight AS (
        PARTITION BY class_name ORDER BY date ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING
    )
)
SELECT class_name, date, clips, total / 14 AS baseline_mean,
       sqrt(14 * squares - total * total) / 14 AS baseline_sd,
       (14 * clips - total) * (14 * clips - total) > 9 * (14 * squares - total * total) AS unusual
FROM sums
WHERE date >= DATE '2026-07-10'
