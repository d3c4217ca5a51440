WITH files AS ($clip_files), fields AS (
    SELECT key, packet_index, unnest(layout, recursive := true)
    FROM ($judged_packets)
    WHERE file_fault IS NULL
)
SELECT tag, tag BETWEEN 1 AND 11 AS known, count(*) AS occurrences,
       count(DISTINCT (key, packet_index)) AS packets, count(DISTINCT key) AS files,
       min(size) AS min_bytes, max(size) AS max_bytes, min(modified_at) AS first_upload
FROM fields JOIN files USING (key)
GROUP BY tag
