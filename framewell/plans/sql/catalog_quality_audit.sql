SELECT date, count(*) AS detections, count(*) - count(DISTINCT stored) AS repeated_rows,
       count(*) FILTER (NOT $valid_confidence) AS bad_confidence,
       count(*) FILTER (NOT $proper_box) AS bad_box,
       count(*) FILTER ($proper_box AND (x1 < 0 OR y1 < 0 OR x2 > 1280 OR y2 > 720)) AS off_picture,
       count(*) FILTER (tier NOT IN ('hits', 'near_misses')) AS other_tier,
       count(*) FILTER (timestamp > TIMESTAMPTZ '2026-08-14 12:00:00+00') AS future_rows
FROM detections AS stored
GROUP BY date
