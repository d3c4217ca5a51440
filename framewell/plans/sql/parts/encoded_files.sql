-- The clip files that hold the rows of `records`.
WITH payloads AS (
    SELECT *, printf(
        '0A%02X%s0B%02X%s0104%08X02%02X%s0304%08X04%02X%s',
        strlen(session_id), hex(session_id), strlen(clip_id), hex(clip_id), frame_id,
        strlen(timestamp), hex(timestamp), track_id, strlen(class_name), hex(class_name)
    ) || array_to_string([
        printf('%02X04%08X', 4 + place, if(isnan(f), 2143289344, f::FLOAT::BIT::UINTEGER))
        FOR f, place IN floats
    ], '') AS payload
    FROM records
)
SELECT session_id, clip_id, tier,
       'raw/' || session_id || '/' || tier || '/' || clip_id || '.klv' AS key, count(*) AS packets,
       unhex(string_agg(printf('%04X', length(payload) // 2) || payload, '' ORDER BY feed_id))
           AS content
FROM payloads
GROUP BY ALL
