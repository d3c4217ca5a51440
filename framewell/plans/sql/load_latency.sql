WITH entries AS ($ledger_entries), waits AS (
    SELECT timezone('UTC', modified_at)::DATE AS upload_date,
           (SELECT epoch_us(min(processed_at)) FROM entries
            WHERE entries.key = files.key AND processed_at >= modified_at)
               - epoch_us(modified_at) AS micros
    FROM ($clip_files) AS files
), days AS (
    SELECT upload_date, count(*) AS files, count(micros) AS loaded,
           list(micros / 1e6 ORDER BY micros NULLS LAST) AS seconds
    FROM waits
    GROUP BY upload_date
)
SELECT upload_date, files, loaded, seconds[(loaded + 1) // 2] AS median_seconds,
       seconds[(95 * loaded + 99) // 100] AS p95_seconds, seconds[loaded] AS max_seconds
FROM days
