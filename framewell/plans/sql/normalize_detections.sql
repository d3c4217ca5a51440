$feed_rows
