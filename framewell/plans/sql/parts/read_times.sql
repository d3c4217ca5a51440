-- The rows of `texts`, with the `instant`, `written_date` and `zone` of their `time_text`.
WITH pieces AS (
    SELECT *, regexp_extract(
        time_text,
        '\A(\d{4}-\d\d-\d\d|\d{8})'
            || '(?:[T ](?:(\d\d:\d\d:\d\d|\d{6})(?:[.,](\d+))?|(\d\d:?\d\d))'
            || '(Z|[+-]\d\d(?::?\d\d)?)?)?\z',
        ['day', 'to_second', 'fraction', 'to_minute', 'zone']
    ) AS piece
    FROM texts
), numbers AS (
    SELECT * EXCLUDE (piece), piece.zone AS zone,
           TRY_CAST(replace(piece.day, '-', '') AS INTEGER) AS ymd,
           rpad(replace(piece.to_second || piece.to_minute, ':', ''), 6, '0')::BIGINT AS hms,
           rpad(piece.fraction, 6, '0')::BIGINT AS micros,
           rpad(regexp_replace(piece.zone, '\D', '', 'g'), 4, '0')::BIGINT AS zone_hm
    FROM pieces
), moments AS (
    SELECT *, try(make_date(ymd // 10000, ymd // 100 % 100, ymd % 100)) AS written_date,
           written_date::TIMESTAMP
               + to_seconds(hms // 10000 * 3600 + hms // 100 % 100 * 60 + hms % 100)
               + to_microseconds(micros)
               - to_minutes(if(zone LIKE '-%', -1, 1) * (zone_hm // 100 * 60 + zone_hm % 100))
               AS moment
    FROM numbers
)
SELECT * EXCLUDE (ymd, hms, micros, zone_hm, moment),
       CASE WHEN ymd >= 10000 AND hms < 240000 AND hms // 100 % 100 < 60 AND hms % 100 < 60
                 AND zone_hm < 2400 AND zone_hm % 100 < 60 AND year(moment) BETWEEN 1 AND 9999
            THEN make_timestamptz(epoch_us(moment)) END AS instant
FROM moments
