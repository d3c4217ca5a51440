"""Schemas and key columns for all tables."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

HITS = "hits"
NEAR_MISSES = "near_misses"

CLIP_KEY = ("session_id", "clip_id", "tier")
CLIP_DAY_KEY = (*CLIP_KEY, "date")
FRAME_KEY = (*CLIP_KEY, "frame_id")
TRACK_KEY = (*CLIP_KEY, "track_id")
CORNER_COLUMNS = ("x1", "y1", "x2", "y2")
MEASUREMENT_COLUMNS = ("confidence", *CORNER_COLUMNS)

# Measurements are stored with this many decimals, and frame numbers as signed 32-bit integers.
STORED_DECIMALS = 4
MAX_FRAME_ID = 2**31 - 1


def _table(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# The catalog: one row per detection per frame. It has no primary key; duplicate rows are valid.
DETECTIONS = _table(
    session_id=StringType(),
    clip_id=StringType(),
    tier=StringType(),
    frame_id=IntegerType(),
    timestamp=TimestampType(),
    track_id=LongType(),
    class_name=StringType(),
    confidence=FloatType(),
    x1=FloatType(),
    y1=FloatType(),
    x2=FloatType(),
    y2=FloatType(),
    date=DateType(),
)

# Reprocessed clips. A clip's rows with the same `redone_at` form one rewrite.
REPROCESSED_DETECTIONS = StructType(
    [*DETECTIONS.fields, StructField("redone_at", TimestampType())]
)

# One row per clip. `ts_key` is the object key of its `.ts` video.
CLIP_SUMMARY = _table(
    session_id=StringType(),
    clip_id=StringType(),
    tier=StringType(),
    started_at=TimestampType(),
    ended_at=TimestampType(),
    detections=LongType(),
    peak_confidence=FloatType(),
    classes=ArrayType(StringType()),
    ts_key=StringType(),
)

# Metadata and content of uploaded objects. `content` is null if it can't be fetched.
LISTING = _table(key=StringType(), size_bytes=LongType(), modified_at=TimestampType())
RAW_OBJECTS = StructType([*LISTING.fields, StructField("content", BinaryType())])
FILE_CONTENTS = _table(key=StringType(), content=BinaryType())

LEDGER_FILES = _table(file_key=StringType(), body=StringType())

# Unvalidated detections from cameras. Only `feed_id` and `received_at` are guaranteed non-null.
EDGE_FEED = _table(
    feed_id=LongType(),
    received_at=TimestampType(),
    session_id=StringType(),
    clip_id=StringType(),
    tier=StringType(),
    frame_id=LongType(),
    timestamp=StringType(),
    track_id=LongType(),
    class_name=StringType(),
    confidence=DoubleType(),
    bbox=ArrayType(DoubleType()),
)

# Saved filter sets for the clip search. A null value disables that filter.
CLIP_SEARCHES = _table(
    search_id=LongType(),
    tier=StringType(),
    class_name=StringType(),
    since_at=TimestampType(),
    until_at=TimestampType(),
)
