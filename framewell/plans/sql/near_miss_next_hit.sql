WITH spans AS ($clip_spans)
SELECT miss.session_id, miss.clip_id, miss.ended_at, hit.clip_id AS hit_clip_id,
       hit.started_at AS hit_started_at,
       (epoch_us(hit.started_at) - epoch_us(miss.ended_at)) / 1e6 AS gap_seconds
FROM spans AS miss LEFT JOIN spans AS hit
  ON hit.session_id = miss.session_id AND hit.tier = 'hits'
 AND epoch_us(hit.started_at) - epoch_us(miss.ended_at) BETWEEN 0 AND 600000000
WHERE miss.tier = 'near_misses'
QUALIFY 1 = row_number() OVER (
    PARTITION BY miss.session_id, miss.clip_id ORDER BY hit.started_at, hit.clip_id
)
