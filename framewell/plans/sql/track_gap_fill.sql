WITH missing AS (
    SELECT *, frame_id - previous.frame_id AS span, unnest(range(1, span)) AS step
    FROM ($steps)
    WHERE span BETWEEN 2 AND 11
)
SELECT session_id, clip_id, tier, track_id, (previous.frame_id + step)::INTEGER AS frame_id,
       previous.frame_id AS from_frame, missing.frame_id AS to_frame,
       previous.x1 + (x1::DOUBLE - previous.x1) * step / span AS x1,
       previous.y1 + (y1::DOUBLE - previous.y1) * step / span AS y1,
       previous.x2 + (x2::DOUBLE - previous.x2) * step / span AS x2,
       previous.y2 + (y2::DOUBLE - previous.y2) * step / span AS y2
FROM missing
