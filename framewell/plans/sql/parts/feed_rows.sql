WITH rounded AS (
    SELECT *, [($four_decimals)::FLOAT FOR exact IN floats::FLOAT[]] AS stored
    FROM ($judged_feed)
    WHERE loadable
)
SELECT feed_id, session_id, clip_id, tier, frame_id::INTEGER AS frame_id, instant AS timestamp,
       track_id, class_name, stored[1] AS confidence, stored[2] AS x1, stored[3] AS y1,
       stored[4] AS x2, stored[5] AS y2, make_timestamp(epoch_us(instant))::DATE AS date
FROM rounded
