WITH files AS (FROM ($pending_files) WHERE content IS NOT NULL), verdicts AS (
    SELECT key, file_fault, count(packet_index) AS packets,
           min(key) FILTER (file_fault IS NOT NULL) OVER () AS halt
    FROM files LEFT JOIN ($judged_packets) USING (key)
    GROUP BY key, file_fault
)
SELECT key,
       CASE WHEN key = halt THEN 'halted' WHEN key > halt THEN 'waiting' ELSE 'committed' END
           AS status,
       if(key >= halt, 0, packets) AS packets,
       if(key = halt, file_fault, NULL) AS fault
FROM verdicts
