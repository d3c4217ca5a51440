"""Test data builders for detections, packets and feed records."""

import struct
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema

from framewell.schema import DETECTIONS

NOON = datetime(2026, 8, 10, 12, tzinfo=UTC)

# Tags are hardcoded rather than imported, so the tests catch a wrong tag in the library.
PACKET_FIELDS = {
    "session_id": (10, "yard"),
    "clip_id": (11, "c1"),
    "frame_id": (1, 3),
    "timestamp": (2, "2026-08-10T12:00:00Z"),
    "track_id": (3, 9),
    "class_name": (4, "car"),
    "confidence": (5, 0.25),
    "x1": (6, 8.0),
    "y1": (7, 16.0),
    "x2": (8, 24.0),
    "y2": (9, 48.0),
}


def at(seconds=0.0, days=0):
    return NOON + timedelta(days=days, seconds=seconds)


def make_bbox(x, y, width=20.0, height=40.0):
    return {
        "x1": x - width / 2,
        "y1": y - height / 2,
        "x2": x + width / 2,
        "y2": y + height / 2,
    }


def make_detection(**overrides):
    row = {
        "session_id": "yard",
        "clip_id": "c1",
        "tier": "hits",
        "frame_id": 0,
        "timestamp": NOON,
        "track_id": 1,
        "class_name": "person",
        "confidence": 0.5,
        **make_bbox(100, 100),
        **overrides,
    }
    return {**row, "date": row["timestamp"].date()}


def make_feed_record(feed_id, **overrides):
    return {
        "feed_id": feed_id,
        "received_at": NOON,
        "tier": "hits",
        "bbox": [8.0, 16.0, 24.0, 48.0],
        **{
            name: value
            for name, (tag, value) in PACKET_FIELDS.items()
            if tag not in range(6, 10)
        },
        **overrides,
    }


def field(tag, value):
    if isinstance(value, str):
        value = value.encode()
    elif not isinstance(value, bytes):
        value = struct.pack(">I" if isinstance(value, int) else ">f", value)
    return bytes([tag, len(value)]) + value


def add_length_prefix(payload):
    return len(payload).to_bytes(2) + payload


def fields(**overrides):
    """Return the encoded fields of a complete packet, omitting any set to None."""
    values = {
        tag: overrides.get(name, value) for name, (tag, value) in PACKET_FIELDS.items()
    }
    return [field(tag, value) for tag, value in values.items() if value is not None]


def packet(extra=b"", **overrides):
    return add_length_prefix(b"".join(fields(**overrides)) + extra)


def make_raw_object(key, content, modified_at=NOON):
    size = len(content or b"")
    return {
        "key": key,
        "size_bytes": size,
        "modified_at": modified_at,
        "content": content,
    }


def make_arrow_table(rows, schema):
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def table(spark, rows, schema=DETECTIONS):
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def write_files(root, files):
    for key, content in files.items():
        path = Path(root, key)
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content)


def get_visible_file_mtimes(folder):
    """Map the relative path of each non-hidden file under a folder to its modification time."""
    return {
        str(path.relative_to(folder)): path.stat().st_mtime_ns
        for path in Path(folder).rglob("*")
        if path.is_file()
        and not any(part[0] in "._" for part in path.relative_to(folder).parts)
    }
