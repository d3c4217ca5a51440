WITH matches AS (
    SELECT search_id, d.*
    FROM clip_searches AS s JOIN detections AS d
      ON (s.tier IS NULL OR s.tier = d.tier)
     AND (s.class_name IS NULL OR s.class_name = d.class_name)
     AND (since_at IS NULL OR timestamp >= since_at)
     AND (until_at IS NULL OR timestamp < until_at)
)
SELECT search_id, $summary_columns FROM matches GROUP BY ALL
