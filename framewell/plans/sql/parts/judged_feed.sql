WITH texts AS (SELECT *, timestamp AS time_text FROM edge_feed)
SELECT *, [confidence, bbox[1], bbox[2], bbox[3], bbox[4]] AS floats,
       coalesce(
           tier IS NOT NULL
           AND frame_id BETWEEN 0 AND 4294967295 AND track_id BETWEEN 0 AND 4294967295
           AND strlen(session_id) <= 255 AND strlen(clip_id) <= 255
           AND strlen(timestamp) <= 255 AND strlen(class_name) <= 255
           AND len([f FOR f IN floats IF NOT isfinite(f) OR abs(f) < 2 ** 128 - 2 ** 103]) = 5,
           false
       ) AS encodable,
       encodable AND instant IS NOT NULL AND frame_id <= 2147483647 AS loadable
FROM ($read_times)
