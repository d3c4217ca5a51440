SELECT session_id, clip_id, date, list(tier ORDER BY tier) AS tiers,
       list(n ORDER BY tier) AS tier_rows
FROM (SELECT session_id, clip_id, date, tier, count(*) AS n FROM detections GROUP BY ALL)
GROUP BY ALL
HAVING count(*) > 1
