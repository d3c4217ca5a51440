WITH files AS ($pending_files), judged AS ($judged_packets), incoming AS ($winning_rows)
$merged_catalog
