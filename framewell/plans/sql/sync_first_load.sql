WITH files AS ($clip_files), judged AS ($judged_packets)
SELECT * EXCLUDE (key) FROM ($winning_rows)
