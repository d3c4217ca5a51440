WITH records AS (
    SELECT session_id, clip_id, tier, frame_id, track_id, class_name,
           strftime(make_timestamp(epoch_us(d.timestamp)), '%Y-%m-%dT%H:%M:%S.%f+00:00')
               AS timestamp,
           [confidence, x1, y1, x2, y2] AS floats,
           row_number() OVER (
               ORDER BY frame_id, d.timestamp, track_id, class_name, confidence, x1, y1, x2, y2
           ) AS feed_id
    FROM detections AS d
    ANTI JOIN raw_objects ON key = 'raw/' || session_id || '/' || tier || '/' || clip_id || '.klv'
    QUALIFY max(greatest(strlen(session_id), strlen(clip_id), strlen(class_name)))
        OVER (PARTITION BY session_id, clip_id, tier) <= 255
)
FROM ($encoded_files)
