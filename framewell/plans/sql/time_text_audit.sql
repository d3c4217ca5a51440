SELECT session_id, count(*) FILTER (timestamp IS NULL) AS missing_rows,
       count(timestamp) - count(instant) AS invalid_rows,
       count(instant) FILTER (zone = '') AS naive_rows,
       count(instant) FILTER (regexp_full_match(zone, 'Z|[+-][0:]+')) AS utc_rows,
       count(instant) FILTER (regexp_matches(zone, '[1-9]')) AS offset_rows,
       count(*) FILTER (make_timestamp(epoch_us(instant))::DATE <> written_date)
           AS day_shifted_rows,
       min(instant) AS first_at, max(instant) AS last_at
FROM ($judged_feed)
WHERE session_id IS NOT NULL
GROUP BY session_id
