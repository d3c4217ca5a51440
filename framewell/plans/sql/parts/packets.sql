-- One row per packet of the clip files in `files`, with its fields as hexadecimal text.
WITH RECURSIVE framed (key, packet_index, rest) AS (
    SELECT key, 0, hex(content) FROM files WHERE octet_length(content) > 0
    UNION ALL
    SELECT key, packet_index + 1, substr(rest, 5 + 2 * ('0x' || left(rest, 4))::INTEGER) AS tail
    FROM framed
    WHERE tail <> ''
), payloads AS (
    SELECT key, packet_index, 2 * ('0x' || left(rest, 4))::INTEGER AS size,
           CASE WHEN length(rest) < 4 THEN 'cut_header'
                WHEN length(rest) < 4 + size THEN 'cut_payload' END AS cut,
           substr(rest, 5, size) AS payload
    FROM framed
), walked (key, packet_index, place, rest) AS (
    SELECT key, packet_index, 0, payload FROM payloads WHERE cut IS NULL AND payload <> ''
    UNION ALL
    SELECT key, packet_index, place + 1,
           substr(rest, 5 + 2 * ('0x0' || substr(rest, 3, 2))::INTEGER) AS tail
    FROM walked
    WHERE tail <> ''
), fields AS (
    SELECT key, packet_index, place, ('0x' || left(rest, 2))::INTEGER AS tag,
           ('0x0' || substr(rest, 3, 2))::INTEGER AS size,
           substr(rest, 5, 2 * size) AS digits,
           try(decode(unhex(digits))) AS words,
           TRY_CAST('0x' || digits AS UINTEGER) AS bits,
           length(rest) < 4 + 2 * size
               OR (tag IN (2, 4, 10, 11) AND words IS NULL)
               OR (tag IN (1, 3, 5, 6, 7, 8, 9) AND size <> 4) AS is_bad,
           bits::BIT::FLOAT AS exact,
           $four_decimals AS number
    FROM walked
)
SELECT key, packet_index,
       arg_max(words, place) FILTER (tag = 10) AS session_id,
       arg_max(words, place) FILTER (tag = 11) AS clip_id,
       arg_max(bits::BIGINT, place) FILTER (tag = 1) AS frame_id,
       arg_max(words, place) FILTER (tag = 2) AS time_text,
       arg_max(bits::BIGINT, place) FILTER (tag = 3) AS track_id,
       arg_max(words, place) FILTER (tag = 4) AS class_name,
       arg_max(number, place) FILTER (tag = 5) AS confidence,
       arg_max(number, place) FILTER (tag = 6) AS x1,
       arg_max(number, place) FILTER (tag = 7) AS y1,
       arg_max(number, place) FILTER (tag = 8) AS x2,
       arg_max(number, place) FILTER (tag = 9) AS y2,
       coalesce(cut, CASE WHEN bool_or(is_bad) THEN 'bad_field' END) AS error,
       count(DISTINCT tag) FILTER (tag BETWEEN 1 AND 11) AS known_tags,
       list({'tag': tag, 'size': fields.size}) AS layout
FROM payloads LEFT JOIN fields USING (key, packet_index)
GROUP BY key, packet_index, cut
