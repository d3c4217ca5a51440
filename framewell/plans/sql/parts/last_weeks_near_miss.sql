tier = 'near_misses' AND timestamp >= TIMESTAMPTZ '2026-08-07 12:00:00+00'
