WITH seen AS (
    SELECT *, count(*) OVER (PARTITION BY class_name) AS class_frames
    FROM (SELECT DISTINCT session_id, clip_id, tier, frame_id, class_name FROM detections)
)
SELECT a.class_name AS class_a, b.class_name AS class_b, count(*) AS frames,
       count(DISTINCT (session_id, clip_id, tier)) AS clips,
       count(*) * (SELECT count(DISTINCT (session_id, clip_id, tier, frame_id)) FROM seen)
           / (a.class_frames * b.class_frames) AS lift
FROM seen AS a JOIN seen AS b USING (session_id, clip_id, tier, frame_id)
WHERE a.class_name < b.class_name
GROUP BY a.class_name, b.class_name, a.class_frames, b.class_frames
