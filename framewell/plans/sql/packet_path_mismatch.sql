WITH files AS ($clip_files), mismatches AS (
    SELECT key, session_id, clip_id, count(*) AS packets, $video_key AS ts_key
    FROM ($judged_packets)
    WHERE file_fault IS NULL
      AND (session_id <> split_part(key, '/', 2) OR clip_id || '.klv' <> split_part(key, '/', 4))
    GROUP BY ALL
)
SELECT *, ts_key IN (SELECT key FROM raw_objects) AS video_exists FROM mismatches
