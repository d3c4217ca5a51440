WITH trials AS (
    SELECT *, floor(confidence::DOUBLE * 10000 + 0.5) AS score,
           unnest(range(5, 100, 5))::INTEGER AS threshold_pct
    FROM detections
    WHERE tier IN ('hits', 'near_misses') AND $valid_confidence
)
SELECT class_name, threshold_pct,
       count(DISTINCT (session_id, clip_id))
           FILTER (tier = 'hits' AND score >= 100 * threshold_pct) AS hit_clips,
       count(DISTINCT (session_id, clip_id))
           FILTER (tier = 'near_misses' AND score >= 100 * threshold_pct) AS near_miss_clips,
       hit_clips / nullif(hit_clips + near_miss_clips, 0) AS hit_share
FROM trials
GROUP BY class_name, threshold_pct
