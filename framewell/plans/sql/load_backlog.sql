WITH days AS (
    SELECT day::DATE AS date, timezone('UTC', day + INTERVAL 1 DAY) AS day_end
    FROM generate_series(TIMESTAMP '2026-06-26', TIMESTAMP '2026-08-14', INTERVAL 1 DAY) AS t (day)
), entries AS ($ledger_entries), waiting AS (
    FROM days JOIN ($clip_files) AS files ON modified_at < day_end
    WHERE NOT EXISTS (
        FROM entries
        WHERE entries.key = files.key AND (processed_at IS NULL OR processed_at < day_end)
    )
)
SELECT date, count(key) AS files, coalesce(sum(size_bytes), 0)::BIGINT AS total_bytes,
       min(modified_at) AS oldest_upload
FROM days LEFT JOIN waiting USING (date)
GROUP BY date
