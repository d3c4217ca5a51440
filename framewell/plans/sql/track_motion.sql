WITH strides AS (
    SELECT *, x - previous.x AS dx, y - previous.y AS dy, sqrt(dx * dx + dy * dy) AS stride
    FROM ($steps)
), tracks AS (
    SELECT session_id, clip_id, tier, track_id, count(*) AS points, sum(stride) AS path_px,
           max(stride / (frame_id - previous.frame_id)) AS max_px_per_frame,
           arg_max(x, frame_id) - arg_min(x, frame_id) AS net_x,
           arg_max(y, frame_id) - arg_min(y, frame_id) AS net_y,
           epoch_us(arg_max(timestamp, frame_id)) - epoch_us(arg_min(timestamp, frame_id)) AS micros
    FROM strides
    GROUP BY ALL
)
SELECT session_id, clip_id, tier, track_id, points, path_px,
       sqrt(net_x * net_x + net_y * net_y) AS displacement_px, max_px_per_frame,
       CASE WHEN micros > 0 THEN path_px / (micros / 1e6) END AS px_per_second
FROM tracks
WHERE points >= 2
