WITH files AS ($clip_files), judged AS ($judged_packets)
SELECT $clip_day_columns FROM ($winning_rows) GROUP BY ALL
