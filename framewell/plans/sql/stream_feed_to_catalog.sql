SELECT $clip_day_columns, max(confidence) AS peak_confidence FROM ($feed_rows) GROUP BY ALL
