"""Tests for clip file decoding, validation and encoding. All inputs, valid or not, are synthetic."""

import math
import struct

from hypothesis import given, settings
from hypothesis import strategies as st

from framewell.operators.decode import decode_packets
from framewell.operators.encode import encode_clips
from framewell.operators.validate import judge_files
from framewell.schema import EDGE_FEED
from tests.builders import (
    PACKET_FIELDS,
    make_feed_record,
    field,
    add_length_prefix,
    packet,
    table,
)
from tests.compare import collect_rows

HAND_ENCODED_PACKET = bytes.fromhex(
    "004f 0a0479617264 0b026331 010400000003 0214323032362d30382d31305431323a30303a30305a"
    "030400000009 0403636172 05043e800000 060441000000 070441800000 080441c00000 090442400000"
)


def files(spark, *contents):
    return spark.createDataFrame(list(enumerate(contents)), "key long, content binary")


def decode_to_rows(spark, content, *columns):
    return collect_rows(
        decode_packets(files(spark, content)).orderBy("packet_index"), *columns
    )


def encode_feed_records(spark, records):
    return encode_clips(table(spark, records, EDGE_FEED))


def test_decoding_and_encoding_match_hand_encoded_packet(spark):
    values = tuple(value for _, value in PACKET_FIELDS.values())
    assert decode_to_rows(spark, HAND_ENCODED_PACKET, *PACKET_FIELDS) == [values]
    clips, _ = encode_feed_records(spark, [make_feed_record(1)])
    assert collect_rows(clips, "key", "content") == [
        ("raw/yard/hits/c1.klv", HAND_ENCODED_PACKET)
    ]


def test_decoding_skips_unknown_tags_and_keeps_last_value_of_repeated_tag(spark):
    content = packet(extra=field(200, b"\xff\x04") + field(4, "bus") + field(0, b""))
    assert decode_to_rows(spark, content, "class_name", "error") == [("bus", None)]


def test_decoding_preserves_sparse_and_duplicate_packets(spark):
    content = (
        add_length_prefix(b"") + add_length_prefix(field(3, 2**32 - 1)) + packet() * 2
    )
    expected = [(0, None, None), (1, 2**32 - 1, None), (2, 9, "car"), (3, 9, "car")]
    assert (
        decode_to_rows(spark, content, "packet_index", "track_id", "class_name")
        == expected
    )


def test_decoding_stops_at_first_malformed_packet(spark):
    content = packet() + packet(extra=field(5, b"abc")) + packet()
    assert decode_to_rows(spark, content, "clip_id", "error") == [
        ("c1", None),
        (None, "bad_field"),
    ]


def test_decoding_large_file_preserves_packet_indexes_and_stops_at_first_error(spark):
    valid_packets = b"".join(packet(frame_id=frame) for frame in range(20_000))
    content = valid_packets + packet(class_name=b"\xff") + valid_packets
    expected = [(frame, frame) for frame in range(20_000)] + [(20_000, None)]
    assert decode_to_rows(spark, content, "packet_index", "frame_id") == expected


def test_validation_reports_first_error_per_file(spark):
    expected = {
        b"": (None, 0),
        packet(confidence=math.nan, frame_id=2**31 - 1) * 2: (None, 2),
        packet() + b"\x00": ("cut_header", 1),
        packet() + packet()[:-1]: ("cut_payload", 1),
        packet(extra=b"\x63\x05ab") + packet(): ("bad_field", 0),
        packet(extra=b"\x63"): ("bad_field", 0),
        packet(class_name=b"\xc3", extra=field(4, "car")): ("bad_field", 0),
        packet(x1=None, timestamp="soon"): ("missing_field", 0),
        packet(timestamp="soon", frame_id=2**31) + b"\x00": ("bad_time", 0),
        packet() * 2 + packet(frame_id=2**31) + packet(x1=None): ("frame_range", 2),
    }
    results = judge_files(files(spark, *expected)).orderBy("key")
    assert collect_rows(results, "fault", "good_packets") == list(expected.values())


def test_unencodable_records_are_rejected_not_truncated(spark):
    cases = [
        {"class_name": "é" * 128},
        {"track_id": 2**32},
        {"bbox": [1.0, 2.0, 3.0]},
        {"confidence": 1e39},
        {"tier": None},
        {"class_name": "x" * 255},
    ]
    clips, rejects = encode_feed_records(
        spark, [make_feed_record(n, **overrides) for n, overrides in enumerate(cases)]
    )
    reasons = ["oversize_text", "id_range", "short_box", "float_range", "missing_field"]
    assert sorted(collect_rows(rejects, "feed_id", "reason")) == list(
        enumerate(reasons)
    )
    assert collect_rows(clips, "content") == [(packet(class_name="x" * 255),)]


WIRE_VALUES = st.fixed_dictionaries(
    {
        "frame_id": st.integers(0, 2**32 - 1),
        "track_id": st.integers(0, 2**32 - 1),
        "timestamp": st.text(max_size=60),
        "class_name": st.text(max_size=60),
        "confidence": st.floats(width=32, allow_nan=False),
    }
)


@settings(max_examples=5, deadline=None, derandomize=True, database=None)
@given(st.lists(WIRE_VALUES, min_size=20, max_size=40))
def test_encode_decode_round_trip(spark, values):
    clips, _ = encode_feed_records(
        spark, [make_feed_record(n, **value) for n, value in enumerate(values)][::-1]
    )
    ((content,),) = collect_rows(clips, "content")
    assert content == b"".join(packet(**value) for value in values)

    columns = list(values[0])
    rounded = [
        {**value, "confidence": round(value["confidence"], 4)} for value in values
    ]
    assert decode_to_rows(spark, content, *columns) == [
        tuple(map(row.get, columns)) for row in rounded
    ]


def test_nan_is_encoded_in_canonical_form(spark):
    (noncanonical_nan,) = struct.unpack(">d", bytes.fromhex("fff8000100000000"))
    clips, _ = encode_feed_records(
        spark, [make_feed_record(1, confidence=noncanonical_nan)]
    )
    assert collect_rows(clips, "content") == [
        (packet(confidence=bytes.fromhex("7fc00000")),)
    ]
