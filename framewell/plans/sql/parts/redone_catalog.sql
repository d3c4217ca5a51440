WITH incoming AS (
    FROM redone_detections
    QUALIFY redone_at = max(redone_at) OVER (PARTITION BY session_id, clip_id, tier, date)
)
$merged_catalog
