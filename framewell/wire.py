"""The cameras' wire format for clip files.

A clip file is zero or more concatenated packets. A packet is a two-byte payload length followed by
tag-length-value (TLV) fields: one tag byte, one length byte and the value. Numbers are big-endian.
"""

# The tag of each field, in the order in which cameras write them.
TAGS = {
    "session_id": 10,
    "clip_id": 11,
    "frame_id": 1,
    "timestamp": 2,
    "track_id": 3,
    "class_name": 4,
    "confidence": 5,
    "x1": 6,
    "y1": 7,
    "x2": 8,
    "y2": 9,
}

# Fields that hold UTF-8 text and unsigned 32-bit integers. All others hold 32-bit floats.
TEXT_FIELDS = ("session_id", "clip_id", "timestamp", "class_name")
INTEGER_FIELDS = ("frame_id", "track_id")

NUMBER_BYTES = 4
MAX_TEXT_BYTES = 255
MAX_INTEGER = 2**32 - 1
