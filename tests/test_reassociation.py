"""Tests for rebuilding tracks from boxes. `class_name`, ignored by the job, is the ground truth."""

import math
import random
from collections import Counter

import pytest

from framewell.analytics.reassociation import rebuild_tracks
from framewell.operators.sequences import FRAMES_PER_BLOCK
from framewell.operators.skew import MAX_GROUP_ROWS_CONF
from framewell.plans.inputs import detections
from framewell.schema import CORNER_COLUMNS, FRAME_KEY
from tests.builders import make_bbox, make_detection, table
from tests.compare import assert_same_rows, collect_rows


def make_scene():
    rng = random.Random(0)

    def generate_track(label, frames, start_x, speed, y, **overrides):
        for frame in frames:
            x = start_x + speed * (frame - frames[0]) + rng.uniform(-0.5, 0.5)
            ids = {"class_name": label, "frame_id": frame, "track_id": rng.randrange(3)}
            yield make_detection(**ids, **make_bbox(x, y), **overrides)

    return [
        *generate_track("heading right", range(30), 100, 8, 100),
        *generate_track("passing it", range(30), 333, -8, 101),
        *generate_track("hidden a while", [*range(10), *range(22, 30)], 100, 12, 300),
        *generate_track("leaving", range(5), 100, 0, 500),
        *generate_track("parking there later", range(25, 30), 100, 0, 500),
        *generate_track(
            "over a block edge",
            range(FRAMES_PER_BLOCK - 5, FRAMES_PER_BLOCK + 5),
            100,
            9,
            100,
        ),
        *generate_track("in another clip", range(30), 100, 8, 100, clip_id="c2"),
    ]


@pytest.mark.parametrize("setting", ["spark", "as_if_large"])
def test_assigns_one_unique_track_id_per_object(spark, request, setting):
    request.getfixturevalue(setting)
    rows = [
        *make_scene(),
        *make_scene()[:5],
        make_detection(class_name="no box", x1=math.nan),
    ]
    assignments = collect_rows(
        rebuild_tracks(table(spark, rows)), "class_name", "rebuilt_track_id"
    )
    assert len(assignments) == len(rows)
    assert dict(assignments)["no box"] is None
    assert (
        len(set(assignments))
        == len(dict(assignments))
        == len({track_id for _, track_id in assignments})
    )


def test_preserves_edge_case_rows_and_assigns_one_box_per_track_per_frame(
    spark, awkward_snapshot
):
    detections_df = detections(spark, awkward_snapshot)
    rebuilt_df = rebuild_tracks(detections_df)
    assert_same_rows(
        rebuilt_df.drop("rebuilt_track_id").toArrow(), detections_df.toArrow()
    )
    boxes_df = rebuilt_df.dropna(subset="rebuilt_track_id").dropDuplicates(
        [*FRAME_KEY, *CORNER_COLUMNS]
    )
    assert set(
        Counter(collect_rows(boxes_df, *FRAME_KEY, "rebuilt_track_id")).values()
    ) == {1}


def test_tracks_are_unchanged_when_all_clips_are_treated_as_skewed(
    spark, sample_snapshot, set_conf
):
    detections_df = detections(spark, sample_snapshot)
    expected = rebuild_tracks(detections_df).toArrow()
    set_conf(MAX_GROUP_ROWS_CONF, 4)
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", False)
    assert_same_rows(rebuild_tracks(detections_df).toArrow(), expected)


def test_cost_ties_break_consistently_in_regular_and_skewed_clips(spark, set_conf):
    rng = random.Random(1)
    rows = [
        make_detection(
            clip_id=clip_id,
            frame_id=frame,
            **make_bbox(100 + 4 * rng.randrange(8), 100)
        )
        for clip_id, num_bursts in [("short", 3), ("long", 45)]
        for start in range(0, 64 * num_bursts, 64)
        for frame in [start, start + 1, start + 2, start + 5, start + 6] * 4
    ]
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", 50)
    expected = rebuild_tracks(table(spark, rows), radius=12, max_gap=2).toArrow()
    set_conf(MAX_GROUP_ROWS_CONF, 800)
    assert_same_rows(
        rebuild_tracks(table(spark, rows), radius=12, max_gap=2).toArrow(), expected
    )


def test_preserves_rows_of_clips_without_valid_boxes(spark):
    detections_df = table(
        spark, [make_detection(x1=math.nan), make_detection(clip_id="c2", x2=math.inf)]
    )
    assert collect_rows(rebuild_tracks(detections_df), "rebuilt_track_id") == [
        (None,),
        (None,),
    ]
