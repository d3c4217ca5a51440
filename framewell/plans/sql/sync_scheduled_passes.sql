WITH passes (pass_no, cutoff) AS (
    VALUES (1, TIMESTAMPTZ '2026-07-15 00:00:00+00'),
           (2, TIMESTAMPTZ '2026-08-01 00:00:00+00'),
           (3, TIMESTAMPTZ '2026-08-15 00:00:00+00')
), files AS ($clip_files), loads AS (
    SELECT key, min(pass_no) AS loaded_in
    FROM files JOIN passes ON modified_at < cutoff
    GROUP BY key
), stored AS (
    FROM ($judged_packets) JOIN loads USING (key) JOIN passes ON loaded_in <= pass_no
    WHERE file_fault IS NULL
    QUALIFY 1 = rank() OVER (
        PARTITION BY pass_no, session_id, clip_id, tier, date ORDER BY loaded_in DESC, key DESC
    )
)
SELECT pass_no, date, count(*) AS detections, count(DISTINCT (session_id, clip_id, tier)) AS clips,
       count(DISTINCT (session_id, clip_id, tier)) FILTER (loaded_in = pass_no) AS clips_written
FROM stored
GROUP BY ALL
