"""Tests for streaming jobs across micro-batches and restarts. Corrupt files are synthetic."""

import os
import random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from framewell.functions.boxes import FRAME_BOUNDS
from framewell.jobs.load import sync
from framewell.jobs.maintenance import compact_catalog
from framewell.schema import DETECTIONS, EDGE_FEED, LISTING, RAW_OBJECTS
from framewell.sources.catalog import Catalog
from framewell.sources.keyed_table import KeyedTable
from framewell.sources.ledger import Ledger
from framewell.streaming import ingest, views
from framewell.streaming.alerts import follow_dwell_alerts
from framewell.streaming.bursts import follow_bursts
from framewell.streaming.feed_health import follow_feed_health
from framewell.streaming.runner import RewrittenCatalogError, read_stream
from tests.builders import (
    NOON,
    make_arrow_table,
    at,
    make_detection,
    make_feed_record,
    packet,
    make_raw_object,
    table,
    write_files,
)
from tests.compare import collect_rows, read_parquet_rows
from tests.faults import stop


class StreamFeeder:
    """Test harness that feeds micro-batches to a single streaming job."""

    def __init__(self, spark, folder):
        self._spark = spark
        self._folder = folder
        self._batches = 0

    def open(self, schema, start_job, **options):
        stream = read_stream(self._spark, self._folder / "inbox", schema)
        self._schema = schema
        self._start = lambda: start_job(stream, self._folder / "catalog", **options)
        self.job = self._start()

    def deliver(self, *rows):
        """Process the rows as one micro-batch and return the job's updated output."""
        self._batches += 1
        staging_dir = self._folder / "draft"
        staging_dir.mkdir()
        pq.write_table(
            make_arrow_table(rows, self._schema), staging_dir / "rows.parquet"
        )
        staging_dir.rename(self._folder / "inbox" / str(self._batches))
        self.job.query.processAllAvailable()
        return self.job.read()

    def deliver_twice(self, *rows, failing_after):
        """Inject a failure just after a batch's last write, then restart the job to replay it."""
        target, method_name = failing_after
        original_write = getattr(target, method_name)
        with pytest.MonkeyPatch.context() as patch, pytest.raises(
            StreamingQueryException
        ):
            patch.setattr(
                target,
                method_name,
                lambda *args, **kwargs: stop(original_write(*args, **kwargs)),
            )
            self.deliver(*rows)
        self.job.query.stop()
        self.job = self._start()
        self.job.query.processAllAvailable()
        return self.job.read()


@pytest.fixture
def inbox(spark, tmp_path):
    feeder = StreamFeeder(spark, tmp_path)
    yield feeder
    feeder.job.query.stop()


def test_clip_summary_counts_replayed_batch_once(inbox):
    inbox.open(DETECTIONS, views.follow_clips)
    assert collect_rows(inbox.deliver(make_detection()), "detections") == [(1,)]
    inbox.deliver_twice(
        make_detection(class_name="bus"), failing_after=(KeyedTable, "_write")
    )
    result_df = inbox.deliver(make_detection(timestamp=at(days=-400)))
    expected = [(3, ["bus", "person"], at(days=-400))]
    assert collect_rows(result_df, "detections", "classes", "started_at") == expected


def test_starting_job_preserves_session_config(spark, inbox, set_conf):
    set_conf("spark.sql.shuffle.partitions", 199)
    original_conf = spark.conf.getAll
    inbox.open(DETECTIONS, views.follow_clips)
    assert spark.conf.getAll == original_conf


def test_available_now_runs_process_catalog_appends_incrementally(
    spark, catalog, tmp_path
):
    for day in range(2):
        rows = [
            make_detection(),
            make_detection(tier="near_misses", timestamp=at(days=day)),
        ]
        catalog.append(table(spark, rows))
        stream = read_stream(spark, catalog.data, DETECTIONS)
        job = views.follow_near_misses(
            stream, tmp_path / "view", NOON, availableNow=True
        )
        job.query.awaitTermination()
        assert collect_rows(job.read(), "detections", "ended_at") == [
            (day + 1, at(days=day))
        ]


def test_stream_can_start_before_first_catalog_load(spark, catalog, tmp_path):
    stream = read_stream(spark, catalog.data, DETECTIONS)
    job = views.follow_near_misses(stream, tmp_path / "view", NOON)
    try:
        catalog.append(table(spark, [make_detection(tier="near_misses")]))
        job.query.processAllAvailable()
    finally:
        job.query.stop()
    assert collect_rows(job.read(), "detections") == [(1,)]


@pytest.mark.parametrize("rewrite", ["replace", "remove", "compact"])
def test_stream_restart_fails_after_catalog_rewrite(spark, catalog, tmp_path, rewrite):
    def refresh_view(view_name):
        stream = read_stream(spark, catalog.data, DETECTIONS)
        job = views.follow_clips(stream, tmp_path / view_name, availableNow=True)
        job.query.awaitTermination()
        return sorted(collect_rows(job.read(), "clip_id", "detections"))

    for clip_id in ("c1", "c2"):
        catalog.replace(table(spark, [make_detection(clip_id=clip_id)]))
    assert refresh_view("view") == [("c1", 1), ("c2", 1)]
    if rewrite == "compact":
        compact_catalog(catalog)
    else:
        getattr(catalog, rewrite)(table(spark, [make_detection(clip_id="c2")]))
    with pytest.raises(RewrittenCatalogError):
        refresh_view("view")
    assert (
        refresh_view("new view")
        == [("c1", 1), ("c2", 1)][: 1 if rewrite == "remove" else 2]
    )


def test_running_stream_fails_before_counting_rewritten_file(spark, catalog, tmp_path):
    catalog.append(table(spark, [make_detection()]))
    job = views.follow_clips(
        read_stream(spark, catalog.data, DETECTIONS), tmp_path / "view"
    )
    job.query.processAllAvailable()
    catalog.replace(table(spark, [make_detection()]))
    with pytest.raises(StreamingQueryException, match="rewritten"):
        job.query.awaitTermination(60)
    assert collect_rows(job.read(), "detections") == [(1,)]


def test_each_row_counts_in_four_sliding_windows(inbox):
    inbox.open(DETECTIONS, views.follow_class_windows)
    inbox.deliver(
        make_detection(timestamp=at(900), tier="near_misses", confidence=0.75)
    )
    windows_df = inbox.deliver(make_detection(timestamp=at(899)))
    assert sorted(collect_rows(windows_df.drop("window_end", "class_name"))) == [
        (at(-2700), 1, 0, 0.5),
        *[(at(start), 2, 1, 0.75) for start in (-1800, -900, 0)],
        (at(900), 1, 1, 0.75),
    ]


def test_batch_upserts_only_nearby_bursts(inbox, tmp_path):
    inbox.open(DETECTIONS, follow_bursts)
    inbox.deliver(*(make_detection(timestamp=at(days=day)) for day in range(20)))
    assert inbox.deliver(make_detection(timestamp=at(5, days=7))).count() == 20
    (upsert_path,) = tmp_path.glob("catalog/bursts/000000000001-*")
    assert read_parquet_rows(upsert_path, "started_at", "detections") == [
        (at(days=7), 2)
    ]


def test_bursts_spanning_multiple_periods_match_brute_force(inbox, monkeypatch):
    monkeypatch.setattr("framewell.streaming.bursts.SLOTS_PER_PERIOD", 2)
    rng, event_seconds = random.Random(0), []
    inbox.open(DETECTIONS, follow_bursts)
    for batch_size in (300, 12, 12):
        event_seconds += (
            batch_seconds := [rng.randrange(4000) for _ in range(batch_size)]
        )
        result_df = inbox.deliver(
            *(
                make_detection(timestamp=at(s), clip_id=str(s // 99))
                for s in batch_seconds
            )
        )

    bursts = []
    for second in sorted(event_seconds):
        if not bursts or second - bursts[-1][-1] >= 30:
            bursts.append([])
        bursts[-1].append(second)
    expected = [
        ("yard", at(b[0]), at(b[-1]), len(b), len({s // 99 for s in b})) for b in bursts
    ]
    assert sorted(collect_rows(result_df)) == expected


def test_late_row_merges_two_bursts(inbox):
    inbox.open(DETECTIONS, follow_bursts)
    assert (
        inbox.deliver(make_detection(), make_detection(timestamp=at(30))).count() == 2
    )
    merged_df = inbox.deliver(make_detection(clip_id="c2", timestamp=at(1)))
    assert collect_rows(merged_df) == [("yard", NOON, at(30), 3, 2)]


def test_dwell_alert_is_raised_once_then_updated(inbox):
    inbox.open(DETECTIONS, follow_dwell_alerts, zone=FRAME_BOUNDS)
    assert inbox.deliver(make_detection(), make_detection(timestamp=at(1.9))).isEmpty()
    alerts_df = inbox.deliver_twice(
        make_detection(timestamp=at(2)), failing_after=(KeyedTable, "_write")
    )
    assert collect_rows(alerts_df, "raised_in_batch", "detections") == [(1, 3)]
    assert collect_rows(
        inbox.deliver(make_detection()), "raised_in_batch", "detections"
    ) == [(1, 4)]


def test_late_video_updates_clip_file_status(inbox):
    inbox.open(LISTING, views.follow_upload_pairs)
    assert collect_rows(
        inbox.deliver(make_raw_object("raw/a/b/c.klv", None)), "status"
    ) == [("no_video",)]
    video = make_raw_object("raw/a/b/c.ts", None, at(601))
    assert collect_rows(inbox.deliver(video), "status") == [("delayed",)]


def test_late_original_reclassifies_existing_record_as_resend(inbox):
    inbox.open(EDGE_FEED, follow_feed_health)
    assert collect_rows(
        inbox.deliver(make_feed_record(2, received_at=at(3600))), "resent"
    ) == [(0,)]
    expected = [(NOON, 2, 1, 0, 0), (at(3600), 1, 0, 1, 1)]
    batch = make_feed_record(1), make_feed_record(3, tier=None)
    result_df = inbox.deliver_twice(*batch, failing_after=(KeyedTable, "_write"))
    assert sorted(collect_rows(result_df)) == expected


def test_feed_is_appended_exactly_once(inbox, tmp_path):
    inbox.open(EDGE_FEED, ingest.append_feed)
    batch = make_feed_record(1), make_feed_record(2, bbox=[])
    inbox.deliver_twice(*batch, failing_after=(Catalog, "append"))
    assert inbox.deliver(make_feed_record(3)).count() == 2
    rejected_rows = read_parquet_rows(
        tmp_path / "catalog/_quarantine/feed", "feed_id", "reason"
    )
    assert rejected_rows == [(2, "short_box")]


def test_greatest_key_takes_precedence_regardless_of_arrival_order(inbox, ledger):
    def make_clip_file(stem, content):
        return make_raw_object(f"raw/yard/hits/{stem}.klv", content, at(days=-400))

    inbox.open(RAW_OBJECTS, ingest.load_arriving_files)
    batch = (
        make_clip_file("b", packet(frame_id=2)),
        make_clip_file("empty", b""),
        make_clip_file("cut", b"\x00"),
    )
    assert inbox.deliver_twice(*batch, failing_after=(Ledger, "append")).count() == 1
    assert collect_rows(
        inbox.deliver(make_clip_file("a", packet(frame_id=1))), "frame_id"
    ) == [(2,)]
    assert collect_rows(
        inbox.deliver(make_clip_file("c", packet(frame_id=3))), "frame_id"
    ) == [(3,)]
    stems = ["a", "b", "c", "empty"]
    assert sorted(collect_rows(ledger.keys(), "key")) == [
        (make_clip_file(stem, b"")["key"],) for stem in stems
    ]


def test_corrupt_reupload_preserves_existing_rows(inbox):
    key = "raw/yard/hits/c1.klv"
    inbox.open(RAW_OBJECTS, ingest.load_arriving_files)
    inbox.deliver(make_raw_object(key, packet(frame_id=1)))
    result_df = inbox.deliver(make_raw_object(key, packet(frame_id=2) + b"\x00"))
    assert collect_rows(result_df, "frame_id") == [(1,)]


def test_upload_ingestion_loads_new_files_regardless_of_mtime(spark, tmp_path):
    def load_new_uploads():
        job = ingest.start_upload_ingestion(spark, root, availableNow=True)
        job.query.awaitTermination()
        return sorted(tier for (tier,) in collect_rows(job.read(), "tier"))

    root = tmp_path / "a b%41[1]"
    write_files(
        root, {"catalog/_manifest/1.jsonl": b'{"key": "raw/yard/recorded/c.klv"}'}
    )
    write_files(
        root,
        {f"raw/yard/{tier}/c.klv": packet() for tier in ("recorded", "new %20+[1]")},
    )
    assert load_new_uploads() == ["new %20+[1]"]
    write_files(root, {"raw/yard/old/c.klv": packet()})
    os.utime(root / "raw/yard/old/c.klv", (1, 1))
    assert load_new_uploads() == ["new %20+[1]", "old"]


def test_streaming_upload_ingestion_matches_batch_load(spark, tmp_path):
    initial_files = {
        "raw/yard/hits/z.klv": packet(frame_id=9),
        "raw/yard/hits/empty.klv": b"",
    }
    later_files = {
        "raw/yard/hits/lesser rival.klv": packet(frame_id=1),
        "raw/_yard/hits/_c.klv": packet(clip_id="c2"),
        "raw/yard/.hits/.c.klv": packet(clip_id="c3"),
    }
    for files in (initial_files, later_files):
        write_files(tmp_path, files)
        ingest.start_upload_ingestion(
            spark, tmp_path, availableNow=True
        ).query.awaitTermination()
    sync(spark, tmp_path, catalog_prefix="batch/")

    for prefix in ("catalog", "batch"):
        catalog_rows = collect_rows(
            Catalog(spark, tmp_path / prefix).read(), "clip_id", "frame_id"
        )
        assert sorted(catalog_rows) == [("c1", 9), ("c2", 3), ("c3", 3)]
        assert sorted(collect_rows(Ledger(spark, tmp_path / prefix).keys())) == sorted(
            zip(initial_files | later_files)
        )
