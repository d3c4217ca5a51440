(isfinite(x1) AND isfinite(y1) AND isfinite(x2) AND isfinite(y2) AND x1 < x2 AND y1 < y2)
