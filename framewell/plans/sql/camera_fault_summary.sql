SELECT split_part(key, '/', 2) AS session_id, fault, count(*) AS files,
       sum(good_packets)::BIGINT AS good_packets, min(key) AS example_key,
       count(*) / sum(count(*)) OVER (PARTITION BY split_part(key, '/', 2)) AS file_share
FROM ($verdicts)
GROUP BY split_part(key, '/', 2), fault
QUALIFY fault IS NOT NULL
