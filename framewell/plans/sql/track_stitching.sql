WITH RECURSIVE tracks AS (
    SELECT session_id, clip_id, tier, track_id,
           row_number() OVER (ORDER BY session_id, clip_id, tier, track_id) AS node,
           arg_min({'micros': epoch_us(timestamp), 'x': x, 'y': y}, frame_id) AS head,
           arg_max({'micros': epoch_us(timestamp), 'x': x, 'y': y}, frame_id) AS tail
    FROM ($points)
    GROUP BY session_id, clip_id, tier, track_id
), links AS (
    SELECT unnest([a.node, b.node]) AS node, unnest([b.node, a.node]) AS neighbour
    FROM tracks AS a JOIN tracks AS b USING (session_id)
    WHERE b.head.micros - a.tail.micros BETWEEN 1 AND 1000000
      AND sqrt((b.head.x - a.tail.x) ** 2 + (b.head.y - a.tail.y) ** 2) <= 64
), reached (origin, node) AS (
    SELECT node, node FROM tracks
    UNION
    SELECT origin, neighbour FROM reached JOIN links USING (node)
), objects AS (
    SELECT node, min(origin) AS least_node, count(*) AS object_tracks FROM reached GROUP BY node
)
SELECT track.session_id, track.clip_id, track.tier, track.track_id, root.clip_id AS root_clip_id,
       root.tier AS root_tier, root.track_id AS root_track_id, object_tracks
FROM tracks AS track JOIN objects USING (node) JOIN tracks AS root ON root.node = least_node
