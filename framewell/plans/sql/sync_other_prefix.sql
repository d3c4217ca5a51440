WITH files AS (
    FROM raw_objects WHERE regexp_full_match(key, 'staging/[^/]+/[^/]+/[^/]*\.klv')
), judged AS ($judged_packets)
SELECT $clip_day_columns FROM ($winning_rows) GROUP BY ALL
