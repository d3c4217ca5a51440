WITH RECURSIVE ranked AS MATERIALIZED (
    SELECT *, dense_rank() OVER (ORDER BY session_id, clip_id, tier, frame_id, class_name) AS scene,
           row_number() OVER (
               PARTITION BY session_id, clip_id, tier, frame_id, class_name
               ORDER BY confidence DESC, track_id, x1, y1, x2, y2, timestamp
           ) AS place,
           (x2::DOUBLE - x1) * (y2::DOUBLE - y1) AS area
    FROM detections
    WHERE $proper_box AND $valid_confidence
), pairs AS (
    SELECT scene, weak.place, strong.place AS stronger, weak.area + strong.area AS areas,
           greatest(least(weak.x2, strong.x2)::DOUBLE - greatest(weak.x1, strong.x1), 0)
               * greatest(least(weak.y2, strong.y2)::DOUBLE - greatest(weak.y1, strong.y1), 0)
               AS shared
    FROM ranked AS weak JOIN ranked AS strong USING (scene)
    WHERE strong.place < weak.place
), rivals AS (
    SELECT scene, place, list(stronger) FILTER (shared / (areas - shared) > 0.5) AS covering
    FROM pairs
    GROUP BY ALL
), walked (scene, place, kept) AS (
    SELECT scene, place, [place] FROM ranked WHERE place = 1
    UNION ALL
    SELECT rivals.scene, rivals.place,
           if(list_has_any(kept, covering), kept, list_append(kept, rivals.place))
    FROM walked JOIN rivals ON rivals.scene = walked.scene AND rivals.place = walked.place + 1
)
SELECT ranked.* EXCLUDE (scene, place, area)
FROM ranked JOIN walked USING (scene, place)
WHERE list_contains(kept, place)
