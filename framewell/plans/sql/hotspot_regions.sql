WITH RECURSIVE busy AS (
    -- A cell is numbered 100 * x + y, so its neighbours differ from it by 1 or by 100.
    SELECT session_id, (100 * floor(x / 32) + floor(y / 32))::INTEGER AS cell, count(*) AS n
    FROM ($boxes)
    WHERE x >= 0 AND x < 1280 AND y >= 0 AND y < 720
    GROUP BY 1, 2
    QUALIFY n >= avg(n) OVER (PARTITION BY session_id)
), reached (session_id, origin, cell) AS (
    SELECT session_id, cell, cell FROM busy
    UNION
    SELECT session_id, origin, busy.cell
    FROM reached JOIN busy USING (session_id)
    WHERE abs(busy.cell - reached.cell) IN (1, 100)
)
SELECT session_id, region // 100 AS cell_x, region % 100 AS cell_y, count(*) AS cells,
       sum(n)::BIGINT AS detections
FROM busy NATURAL JOIN (SELECT session_id, cell, min(origin) AS region FROM reached GROUP BY ALL)
GROUP BY ALL
