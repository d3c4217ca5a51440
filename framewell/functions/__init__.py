"""Column expressions for object keys, timestamps, numbers and bounding boxes."""
