-- The packets of `files`, each with its own `fault` and the first one of its file.
WITH texts AS ($packets), faults AS (
    SELECT *, CASE WHEN error IS NOT NULL THEN error
                   WHEN known_tags < 11 THEN 'missing_field'
                   WHEN instant IS NULL THEN 'bad_time'
                   WHEN frame_id > 2147483647 THEN 'frame_range' END AS fault
    FROM ($read_times)
)
SELECT *, split_part(key, '/', 3) AS tier, make_timestamp(epoch_us(instant))::DATE AS date,
       arg_min(fault, packet_index) OVER (PARTITION BY key) AS file_fault
FROM faults
