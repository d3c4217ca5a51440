"""Models trained on the catalog to select clips and tracks for review."""
