WITH files AS (FROM ($clip_files) WHERE content IS NOT NULL)
SELECT key, file_fault AS fault,
       coalesce(min(packet_index) FILTER (packets.fault IS NOT NULL), count(packet_index))
           AS good_packets
FROM files LEFT JOIN ($judged_packets) AS packets USING (key)
GROUP BY key, file_fault
