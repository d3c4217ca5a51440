SELECT $summary_columns FROM ($synced_catalog) WHERE $last_weeks_near_miss GROUP BY ALL
