"""Helpers for raw area object keys of the form `{prefix}{session}/{tier}/{stem}{extension}`."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RAW_PREFIX = "raw/"
CLIP_EXTENSION = ".klv"
VIDEO_EXTENSION = ".ts"


def normalize_prefix(prefix: str) -> str:
    """Ensure a non-empty prefix has a trailing slash, so that `raw` cannot match `rawcopy/`."""
    return prefix if not prefix or prefix.endswith("/") else prefix + "/"


def percent_decode(path: Column) -> Column:
    """Percent-decode a path from Spark's `_metadata` column, treating `+` as a literal."""
    return F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))


def split_key(key: Column, prefix: str = RAW_PREFIX) -> Column:
    """Strip the prefix from a key and split the rest into path segments."""
    return F.split(F.substr(key, F.lit(len(normalize_prefix(prefix)) + 1)), "/")


def _matches_key_layout(key: Column, prefix: str, extension: str) -> Column:
    parts = split_key(key, prefix)
    return (
        key.startswith(normalize_prefix(prefix))
        & key.endswith(extension)
        & (F.size(parts) == 3)
        & ~F.array_contains(parts, "")
    )


def is_clip_key(key: Column, prefix: str = RAW_PREFIX) -> Column:
    """Check whether a key refers to a clip file: three non-empty segments, ending in `.klv`."""
    return _matches_key_layout(key, prefix, CLIP_EXTENSION)


def is_video_key(key: Column, prefix: str = RAW_PREFIX) -> Column:
    """Check whether a key refers to a video: three non-empty segments, ending in `.ts`."""
    return _matches_key_layout(key, prefix, VIDEO_EXTENSION)


def strip_extension(key: Column) -> Column:
    """Remove the file extension, leaving the stem shared by a clip file and its video."""
    return F.left(key, F.length(key) - F.length(F.substring_index(key, ".", -1)) - 1)


def extract_tier(key: Column) -> Column:
    """Return the tier segment of a clip key."""
    return F.substring_index(F.substring_index(key, "/", -2), "/", 1)


def _build_object_key(prefix: str, extension: str) -> Column:
    path = F.concat_ws("/", "session_id", "tier", "clip_id")
    return F.concat(F.lit(normalize_prefix(prefix)), path, F.lit(extension))


def clip_key(prefix: str = RAW_PREFIX) -> Column:
    """Build the key of a row's clip file from its `session_id`, `tier` and `clip_id`."""
    return _build_object_key(prefix, CLIP_EXTENSION)


def video_key(prefix: str = RAW_PREFIX) -> Column:
    """Build the key of a row's video from its `session_id`, `tier` and `clip_id`."""
    return _build_object_key(prefix, VIDEO_EXTENSION)


def discover_clips(listing: DataFrame, prefix: str = RAW_PREFIX) -> DataFrame:
    """Filter a listing to clip files, adding `session_id`, `tier` and `clip_stem` after `key`.

    Other objects, such as videos, summaries and keys at other depths, are silently dropped.
    """
    key = F.col("key")
    parts = split_key(key, prefix)
    return listing.filter(is_clip_key(key, prefix)).select(
        "key",
        F.get(parts, 0).alias("session_id"),
        F.get(parts, 1).alias("tier"),
        strip_extension(F.get(parts, 2)).alias("clip_stem"),
        *(name for name in listing.columns if name != "key"),
    )
