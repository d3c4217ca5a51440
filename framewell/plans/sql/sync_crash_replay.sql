SELECT $clip_day_columns FROM ($synced_catalog) GROUP BY ALL
