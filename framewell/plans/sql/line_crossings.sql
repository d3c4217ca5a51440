SELECT session_id, date, count(*) FILTER (x >= 640) AS rightward,
       count(*) FILTER (x < 640) AS leftward, count(DISTINCT (clip_id, tier, track_id)) AS tracks
FROM ($steps)
WHERE (previous.x < 640) <> (x < 640)
GROUP BY ALL
