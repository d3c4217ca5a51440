FROM ($boxes)
QUALIFY 1 = row_number() OVER (
    PARTITION BY session_id, clip_id, tier, track_id, frame_id ORDER BY timestamp, x1, y1, x2, y2
)
