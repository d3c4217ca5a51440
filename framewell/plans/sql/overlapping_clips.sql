WITH spans AS ($clip_spans)
SELECT session_id, a.clip_id AS clip_a, a.tier AS tier_a, b.clip_id AS clip_b, b.tier AS tier_b,
       greatest(a.started_at, b.started_at) AS overlap_start,
       least(a.ended_at, b.ended_at) AS overlap_end
FROM spans AS a JOIN spans AS b USING (session_id)
WHERE (a.clip_id, a.tier) < (b.clip_id, b.tier) AND overlap_start <= overlap_end
