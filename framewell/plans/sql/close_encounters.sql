WITH boxes AS ($boxes), pairs AS (
    SELECT session_id, clip_id, tier, frame_id, person.track_id AS person_track,
           vehicle.track_id AS vehicle_track,
           sqrt((person.x - vehicle.x) ** 2 + (person.y - vehicle.y) ** 2) AS distance
    FROM boxes AS person JOIN boxes AS vehicle USING (session_id, clip_id, tier, frame_id)
    WHERE person.class_name = 'person'
      AND vehicle.class_name IN ('car', 'van', 'truck', 'bus', 'motorcycle')
)
SELECT session_id, clip_id, tier, person_track, vehicle_track, count(DISTINCT frame_id) AS frames,
       min(distance) AS min_distance,
       first(frame_id ORDER BY distance, frame_id) AS closest_frame, $video_key AS ts_key
FROM pairs
WHERE distance <= 100 AND person_track <> vehicle_track
GROUP BY ALL
