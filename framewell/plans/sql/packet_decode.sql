WITH files AS ($clip_files), reached AS (
    FROM ($packets)
    QUALIFY packet_index <= coalesce(
        min(packet_index) FILTER (error IS NOT NULL) OVER (PARTITION BY key), packet_index
    )
)
SELECT key, packet_index, session_id, clip_id, frame_id, time_text AS timestamp, track_id,
       class_name, confidence, x1, y1, x2, y2, error
FROM reached WHERE error IS NULL
UNION ALL BY NAME
SELECT key, packet_index, error FROM reached WHERE error IS NOT NULL
