"""A small synthetic snapshot with frequent ties, boundary values and deliberately corrupt data.

Values are sampled from short lists and coarse grids, so rows often collide and hit thresholds.
"""

import json
import math
import random
from datetime import UTC, datetime, timedelta, timezone

import pyarrow.parquet as pq

from framewell.sources.snapshot import TABLE_SCHEMAS
from tests.builders import (
    make_arrow_table,
    make_bbox,
    make_detection,
    make_feed_record,
    field,
    fields,
    add_length_prefix,
    make_raw_object,
)

SESSIONS = ["gate", "Gate", "north lot", "50%+[2]", "café", "café", "_x", "a:b", ".."]
CLIPS = ["c1", "c2", "C1", "", ".c", "c.klv", "￮", "\U0001f697", "é" * 127, 'q"\\']
TIERS = (
    ["hits"] * 4 + ["near_misses"] * 4 + ["Hits", "\U0001f6a6", "a_rather_long_tier"]
)
EDGE_CASE_CLASSES = ["Person", "person ", "", "cart, 'flat'", "\U0001f415"]
CLASSES = ["person"] * 5 + ["car"] * 3 + ["bus", *EDGE_CASE_CLASSES]
KEY_SUFFIX_PROBABILITIES = {
    ".klv": 0.8,
    "_again.klv": 0.3,
    ".KLV": 0.05,
    "/1.klv": 0.05,
}
EXTRA_FIELDS = [field(0, b""), field(255, b"\xff" * 255), field(4, "fox"), field(3, 5)]
FLOAT_MAX = 3.4028234663852886e38
EDGE_CASE_NUMBERS = [
    math.nan,
    math.inf,
    -math.inf,
    -1.0,
    -0.001,
    1.5,
    1e20,
    FLOAT_MAX,
    -FLOAT_MAX,
    1e-40,
]
CONFIDENCES = [0.0, 0.03125, 0.125, 0.375, 0.5, 0.5, 0.7, 0.7, 0.94995, 0.95, 1.0]
FIRST_FRAMES = [0, 0, 0, 58, 4090, 8180, 2**31 - 70]
GAPS = [0, 0, 0, 1, 2, 3, 30, 31, 300, 301, 302, 600, 601, 602, -1, -2]
JITTER_OFFSETS = [0] * 6 + [1, -1]
BOUNDARY_TIMESTAMPS = [
    datetime(2026, month, day, hour, tzinfo=UTC)
    for month, day, hour in [
        (6, 26, 0),
        (7, 1, 0),
        (7, 10, 0),
        (7, 10, 12),
        (7, 15, 0),
        (7, 15, 12),
        (7, 20, 12),
        (8, 1, 0),
        (8, 1, 12),
        (8, 7, 0),
        (8, 7, 12),
        (8, 14, 12),
        (8, 15, 0),
    ]
] + [datetime(1970, 1, 1, tzinfo=UTC)]

EDGE_CASE_TIMESTAMPS = [
    "2026-07-20",
    "20260720 12:30+23:59",
    "2026-07-20T1230-00",
    "20260720T123059,1234567-0030",
    "2026-02-29",
    "2026-07-20T24:00",
    "2026-07-20T12:00:60",
    "2026-07-20T12:00+24:00",
    "2026-07-20T12",
    "2026-07-20T12:30.5",
    "2026-07-20Z",
    "2026-0720",
    "2026-07-20\n",
    " 2026-07-20",
    "14:22:07",
    "",
]

EDGE_CASE_LEDGER_LINES = [
    "",
    " \t",
    " ",
    "edited by hand",
    '{"key": "raw/gate/hi',
    '{"key": null}',
    '{"key": 7}',
    '{"key": ["a"]}',
    '{"Key": "a"}',
    '{"inner": {"key": "a"}}',
    '[{"key": "a"}]',
    '"key"',
    "null",
    "{'key': 'a'}",
    '{"key": "a"} and more',
    '{"key": "a"}{"key": "b"}',
    '{"key": "a"},{"key": "b"}',
    '{"key": "a"}]',
    '{"key": "a",}',
    '{"key": "a", "tries": NaN}',
    '﻿{"key": "a"}',
    ' {"key": "", "processed_at": 20260720} ',
    '{"k\\u0065y": "gone\\/\\u00e9\\n", "more": [{"key": 1}]}',
]


class _SnapshotDataGenerator:
    def __init__(self, seed):
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def sometimes(self, probability):
        return self.random.random() < probability

    def instant(self, base_timestamps=BOUNDARY_TIMESTAMPS):
        offset = timedelta(
            seconds=self.pick(GAPS), microseconds=self.pick(JITTER_OFFSETS)
        )
        return self.pick(base_timestamps) + offset

    def clip(self):
        session_id = SESSIONS[0] if self.sometimes(0.4) else self.pick(SESSIONS)
        clip_id = (
            f"n{self.random.randrange(40)}" if self.sometimes(0.5) else self.pick(CLIPS)
        )
        return {"session_id": session_id, "clip_id": clip_id, "tier": self.pick(TIERS)}

    def number(self, default):
        return self.pick(EDGE_CASE_NUMBERS) if self.sometimes(0.02) else float(default)

    def track(self, clip, start_time, first_frame):
        x = self.pick([0, 320, 576, 640, 704, 960, 1280])
        y = self.pick([360, 360, 424, 440, 720])
        track_id = self.pick([0, 1, 2, 3, 4, 2**32 - 1])
        class_name = self.pick(CLASSES)
        frame_offset = 0
        for _ in range(self.pick([1, 1, 2, 3, 5, 5, 14])):
            bbox = make_bbox(x, y, width=self.pick([30, 60, 120]), height=60)
            frame_time = start_time + frame_offset * timedelta(seconds=0.25)
            row = make_detection(
                **clip,
                frame_id=min(first_frame + frame_offset, 2**31 - 1),
                timestamp=self.instant() if self.sometimes(0.01) else frame_time,
                track_id=track_id,
                class_name=self.pick(CLASSES) if self.sometimes(0.15) else class_name,
                confidence=self.number(self.pick(CONFIDENCES)),
                **{name: self.number(value) for name, value in bbox.items()},
            )
            yield from [row] * self.pick([1, 1, 1, 1, 2])
            frame_offset += self.pick([1] * 12 + [0, 2, 4, 11, 12])
            x += self.pick([0, 0, 10, 20, 32, -32, 60, 100, -64])

    def clip_rows(self, clip):
        start_time = self.instant(
            BOUNDARY_TIMESTAMPS if self.sometimes(0.6) else BOUNDARY_TIMESTAMPS[10:11]
        )
        first_frame = self.pick(FIRST_FRAMES)
        num_tracks = self.pick([1, 1, 2, 4, 9])
        return [
            row
            for _ in range(num_tracks)
            for row in self.track(clip, start_time, first_frame)
        ]

    def time_text(self, timestamp, edge_case_probability):
        if self.sometimes(edge_case_probability):
            return self.pick(EDGE_CASE_TIMESTAMPS)
        zone = timezone(timedelta(minutes=self.pick([0, 0, 330, -300, -30, 1200])))
        text = timestamp.astimezone(zone).isoformat(self.pick("T "))
        return text.replace("+00:00", self.pick(["", "Z", "-00:00"]))

    def packet(self, row):
        encoded_fields = fields(
            **{**row, "timestamp": self.time_text(row["timestamp"], 0.003)}
        )
        self.random.shuffle(encoded_fields)
        if self.sometimes(0.1):
            extra_field = self.pick(EXTRA_FIELDS)
            encoded_fields.insert(
                self.random.randrange(len(encoded_fields)), extra_field
            )
        return add_length_prefix(b"".join(encoded_fields))

    def clip_file(self, clip):
        if self.sometimes(0.12):
            return self.pick([None, b""])
        packets = [self.packet(row) for row in self.clip_rows(clip)]
        valid_payload = b"".join(fields())
        malformed_packets = [
            add_length_prefix(b""),
            add_length_prefix(valid_payload + b"\x63"),
            add_length_prefix(valid_payload + b"\x63\x02a"),
            add_length_prefix(field(4, b"\xc3") + valid_payload),
            add_length_prefix(valid_payload + field(5, b"abc")),
            add_length_prefix(b"".join(fields(track_id=None, timestamp="soon"))),
            add_length_prefix(b"".join(fields(frame_id=2**31))),
        ]
        for _ in range(self.pick([0] * 10 + [1, 2])):
            packets.insert(
                self.random.randrange(len(packets) + 1), self.pick(malformed_packets)
            )
        return b"".join(packets) + self.pick([b""] * 30 + [b"\x00", b"\x00\x05ab"])

    def raw_objects(self, clips):
        objects = {
            key: b""
            for key in ["raw/", "raw/gate", "raw//hits/c.klv", "rawer/a/b/c.klv"]
        }
        mtimes = {}
        for clip in clips:
            prefix = self.pick(["raw/"] * 6 + ["staging/"])
            stem = "{}{session_id}/{tier}/{clip_id}".format(prefix, **clip)
            for suffix, probability in KEY_SUFFIX_PROBABILITIES.items():
                if self.sometimes(probability):
                    payload_clip = clip if self.sometimes(0.9) else self.clip()
                    objects[stem + suffix] = self.clip_file(payload_clip)
            if self.sometimes(0.8):
                objects[stem + ".ts"] = None
            mtimes[stem + ".klv"] = self.instant()
            mtimes[stem + ".ts"] = self.instant([mtimes[stem + ".klv"]])
        return [
            make_raw_object(key, objects[key], mtimes.get(key) or self.instant())
            for key in objects
        ]

    def ledger_files(self, objects):
        lines = list(EDGE_CASE_LEDGER_LINES)
        for raw_object in objects:
            for _ in range(self.pick([0, 0, 0, 1, 1, 2])):
                processed_at = self.instant(
                    [raw_object["modified_at"]] * 10 + BOUNDARY_TIMESTAMPS
                )
                entry = {
                    "key": raw_object["key"],
                    "processed_at": self.time_text(processed_at, 0.1),
                }
                lines.append(json.dumps(entry, ensure_ascii=self.sometimes(0.5)))
        self.random.shuffle(lines)
        return [
            {
                "file_key": f"catalog/_manifest/{offset}.jsonl",
                "body": self.pick(["\n", "\r\n"]).join(lines[offset : offset + 3])
                + self.pick(["", "\n"]),
            }
            for offset in range(0, len(lines) + 3, 3)
        ]

    def feed(self, clips):
        edge_case_overrides = [
            {name: None} for name in TABLE_SCHEMAS["edge_feed"].names[2:]
        ] + [
            {"frame_id": 2**31},
            {"frame_id": -1},
            {"track_id": 2**32},
            {"class_name": "é" * 128},
            {"class_name": "x" * 255},
            {"session_id": "a/b"},
            {"tier": ""},
            {"confidence": 1e39},
            {"confidence": math.nextafter(FLOAT_MAX, math.inf)},
            {"bbox": [1.0, 2.0, 3.0]},
            {"bbox": [1.0, None, 3.0, 4.0]},
            {"bbox": [1.0, 2.0, 3.0, 4.0, None, 1e300]},
        ]
        records = []
        for row in (row for clip in clips for row in self.clip_rows(clip)):
            payload = {**row, "timestamp": self.time_text(row["timestamp"], 0.1)}
            payload["bbox"] = [row["x1"], row["y1"], row["x2"] + 0.123456, row["y2"]]
            payload.update(
                self.pick(edge_case_overrides) if self.sometimes(0.2) else {}
            )
            for _ in range(self.pick([1, 1, 2, 3])):
                received_at = self.instant(
                    [row["timestamp"]] * 20 + BOUNDARY_TIMESTAMPS
                )
                records.append({**payload, "received_at": received_at})
        self.random.shuffle(records)
        return [
            make_feed_record(feed_id, **record)
            for feed_id, record in enumerate(records, -5)
        ]

    def search(self, search_id):
        filters = {
            "tier": self.pick([*TIERS, ""]),
            "class_name": self.pick([*CLASSES, "%"]),
            "since_at": self.instant(),
            "until_at": self.instant(),
        }
        active_filters = {
            name: value for name, value in filters.items() if self.sometimes(0.4)
        }
        return {"search_id": search_id, **active_filters}


def write_snapshot(folder, **tables):
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), f"{folder}/{name}.parquet"
        )
    return str(folder)


def write_edge_case_snapshot(folder, seed):
    generator = _SnapshotDataGenerator(seed)
    clips = [generator.clip() for _ in range(200)]
    objects = generator.raw_objects(clips[50:] + [generator.clip() for _ in range(50)])
    reprocessed_rows = [
        {**row, "redone_at": generator.pick(BOUNDARY_TIMESTAMPS[:2])}
        for clip in clips[:60] + [generator.clip()]
        for row in generator.clip_rows(clip)
    ]
    return write_snapshot(
        folder,
        detections=[row for clip in clips for row in generator.clip_rows(clip)],
        raw_objects=objects,
        ledger_files=generator.ledger_files(objects),
        redone_detections=reprocessed_rows,
        edge_feed=generator.feed(clips[:40]),
        clip_searches=[generator.search(search_id) for search_id in range(40)],
    )
