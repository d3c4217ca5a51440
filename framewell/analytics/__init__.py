"""Read-only analytical queries over detections and uploads, as DataFrame transformations."""
