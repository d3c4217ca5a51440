-- Each point of a track, with the one before it as `previous`.
SELECT *, lag({'frame_id': frame_id, 'x': x, 'y': y, 'x1': x1, 'y1': y1, 'x2': x2, 'y2': y2})
    OVER (PARTITION BY session_id, clip_id, tier, track_id ORDER BY frame_id) AS previous
FROM ($points)
