SELECT clip.key, clip.modified_at AS uploaded_at, video.modified_at AS video_at,
       CASE WHEN video_at IS NULL THEN 'no_video'
            WHEN abs(epoch_us(video_at) - epoch_us(uploaded_at)) <= 600000000 THEN 'paired'
            ELSE 'delayed' END AS status
FROM ($clip_files) AS clip LEFT JOIN raw_objects AS video ON video.key = left(clip.key, -4) || '.ts'
