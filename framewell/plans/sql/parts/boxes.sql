SELECT *, (x1::DOUBLE + x2::DOUBLE) / 2 AS x, (y1::DOUBLE + y2::DOUBLE) / 2 AS y
FROM detections
WHERE $proper_box
