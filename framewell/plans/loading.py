"""Plans that load clip files into a catalog."""

from contextlib import suppress
from datetime import UTC, date, datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from framewell.analytics.clips import find_recent_near_misses, summarize_clip_days
from framewell.functions.keys import RAW_PREFIX, discover_clips
from framewell.jobs.intake import MIN_FILE_BYTES
from framewell.jobs.load import (
    FaultyClipError,
    backfill,
    open_lineage_table,
    reload_changed,
    sync,
)
from framewell.jobs.retries import open_attempts_table, sync_with_retries
from framewell.operators.validate import judge_files
from framewell.plans.inputs import MONTH_START, NOW, Site, raw_area
from framewell.schema import CLIP_KEY, CLIP_DAY_KEY
from framewell.sources.catalog import Catalog, Change
from framewell.sources.raw_area import FolderArea, TableArea
from framewell.sources.scratch import materialize
from framewell.sources.snapshot import read_table

SCHEDULE = (
    datetime(2026, 7, 15, tzinfo=UTC),
    MONTH_START,
    datetime(2026, 8, 15, tzinfo=UTC),
)


class _SimulatedCrash(Exception):
    """Aborts a load after its data is written but before the ledger is updated."""


class _ProgressTrackingArea(TableArea):
    """Tracks load progress by recording the highest fetched key."""

    reached = ""

    def fetch(self, keys: DataFrame) -> DataFrame:
        self.reached = keys.agg(F.max("key")).first()[0] or self.reached
        return super().fetch(keys)


def sync_first_load(spark: SparkSession, snapshot: str) -> DataFrame:
    """Build a catalog and its ledger from a folder tree of uploads, and return all catalog rows."""
    site = Site(spark, snapshot)
    FolderArea(spark, site.root).store(
        raw_area(spark, snapshot).clip_files(RAW_PREFIX), RAW_PREFIX
    )
    sync(spark, site.root, now=NOW)
    return site.catalog.read()


def sync_incremental(spark: SparkSession, snapshot: str) -> DataFrame:
    """Load files not yet in the ledger and return the status of every clip file."""
    site = Site(spark, snapshot).with_catalog_and_ledger()
    return sync(spark, site.root, area=raw_area(spark, snapshot), now=NOW).files.drop(
        "fault"
    )


def sync_dry_run(spark: SparkSession, snapshot: str) -> DataFrame:
    """Report which clip files would be loaded and which are already processed."""
    site = Site(spark, snapshot).with_ledger()
    result = sync(spark, site.root, area=raw_area(spark, snapshot), dry_run=True)
    return discover_clips(result.files.select("key", "status"))


def sync_crash_replay(spark: SparkSession, snapshot: str) -> DataFrame:
    """Simulate a crash between the data and ledger writes, rerun, and list the clip-days."""

    def simulate_crash(change: Change) -> None:
        raise _SimulatedCrash

    site = Site(spark, snapshot).with_catalog_and_ledger()
    area = raw_area(spark, snapshot)
    with suppress(_SimulatedCrash):
        sync(spark, site.root, area=area, now=NOW, after_data=simulate_crash)
    sync(spark, site.root, area=area, now=NOW)
    return summarize_clip_days(site.catalog.read())


def sync_resume_backlog(spark: SparkSession, snapshot: str) -> DataFrame:
    """Abort a batched load before it records its last file, resume, and report each valid file."""
    site = Site(spark, snapshot).with_catalog_and_ledger()
    area = _ProgressTrackingArea(read_table(spark, snapshot, "raw_objects"))
    pending_df = discover_clips(area.listing(RAW_PREFIX)).join(
        site.ledger.keys(), "key", "left_anti"
    )
    validated_df = judge_files(area.fetch(materialize(pending_df)).dropna()).filter(
        "fault IS NULL"
    )
    valid_files_df = materialize(
        validated_df.withColumnRenamed("good_packets", "packets")
    )
    file_count, last_key = valid_files_df.agg(F.count("*"), F.max("key")).first()

    def crash_on_last_file(change: Change) -> None:
        if file_count and area.reached >= last_key:
            raise _SimulatedCrash

    lineage_table = open_lineage_table(site.catalog.location / "_owners")
    options = {
        "area": area,
        "owners": lineage_table,
        "slice_bytes": max(1, file_count // 4) * MIN_FILE_BYTES,
    }
    with suppress(_SimulatedCrash):
        sync(spark, site.root, now=NOW, after_data=crash_on_last_file, **options)
    sync(spark, site.root, now=NOW + timedelta(hours=1), **options)

    clip_days_df = summarize_clip_days(site.catalog.read()).join(
        lineage_table.read(), list(CLIP_DAY_KEY)
    )
    stored_counts_df = clip_days_df.groupBy("key").agg(
        F.sum("detections").alias("rows_stored")
    )
    run_number = (
        F.when(F.col("last_processed_at") == NOW, 1).otherwise(2).alias("run_no")
    )
    return (
        valid_files_df.join(site.ledger.marks(), "key")
        .join(stored_counts_df, "key", "left")
        .select(
            "key",
            run_number,
            "marks",
            "packets",
            F.zeroifnull("rows_stored").alias("rows_stored"),
        )
    )


def sync_retry_tracking(spark: SparkSession, snapshot: str) -> DataFrame:
    """Run three daily loads with at most two attempts per file, and list each file's attempts."""
    site = Site(spark, snapshot).with_catalog_and_ledger()
    objects_df = read_table(spark, snapshot, "raw_objects")
    for now in (NOW - timedelta(days=days_ago) for days_ago in (2, 1, 0)):
        area = TableArea(objects_df.filter(F.col("modified_at") < now))
        sync_with_retries(spark, site.root, max_attempts=2, area=area, now=now)
    return open_attempts_table(site.catalog.location).read()


def sync_rerun_totals(spark: SparkSession, snapshot: str) -> DataFrame:
    """Run the load twice and return each pass's totals to show that it is idempotent."""
    site = Site(spark, snapshot).with_catalog_and_ledger()
    area = raw_area(spark, snapshot)

    def run_pass(pass_number: int) -> DataFrame:
        totals_df = sync(spark, site.root, area=area, now=NOW).totals()
        row_count = F.lit(site.catalog.read().count()).cast("long")
        return totals_df.select(
            F.lit(pass_number).alias("pass_no"), "*", row_count.alias("catalog_rows")
        )

    return run_pass(1).unionByName(run_pass(2))


def sync_strict_halt(spark: SparkSession, snapshot: str) -> DataFrame:
    """Load in strict mode and list the readable pending files as committed, halted or waiting."""
    site = Site(spark, snapshot).with_catalog_and_ledger()
    try:
        result = sync(
            spark, site.root, area=raw_area(spark, snapshot), strict=True, now=NOW
        )
    except FaultyClipError as error:
        result = error.result
    return (
        result.files.filter(~F.col("status").isin("already_done", "unavailable"))
        .replace(["loaded", "empty"], "committed", "status")
        .select("key", "status", "packets", "fault")
    )


def sync_other_prefix(spark: SparkSession, snapshot: str) -> DataFrame:
    """Load `staging/` into a separate catalog under `out/` and list its clip-days."""
    root = Site(spark, snapshot).root
    sync(spark, root, "staging/", "out/", area=raw_area(spark, snapshot), now=NOW)
    return summarize_clip_days(Catalog(spark, root / "out/").read())


def sync_scheduled_passes(spark: SparkSession, snapshot: str) -> DataFrame:
    """Load the files uploaded before each scheduled time, and return daily counts per pass."""
    site = Site(spark, snapshot)
    objects_df = read_table(spark, snapshot, "raw_objects")

    def run_pass(pass_number: int, now: datetime) -> DataFrame:
        area = TableArea(objects_df.filter(F.col("modified_at") < now))
        written_df = sync(spark, site.root, area=area, now=now).clip_days
        return materialize(
            site.catalog.read()
            .groupBy("date")
            .agg(
                F.count("*").alias("detections"),
                F.count_distinct(*CLIP_KEY).alias("clips"),
            )
            .join(
                written_df.groupBy("date").agg(F.count("*").alias("clips_written")),
                "date",
                "left",
            )
            .fillna(0, "clips_written")
            .select(F.lit(pass_number).alias("pass_no"), "*")
        )

    return reduce(
        DataFrame.unionByName,
        [run_pass(*pass_args) for pass_args in enumerate(SCHEDULE, 1)],
    )


def sync_then_near_misses(spark: SparkSession, snapshot: str) -> DataFrame:
    """Sync the catalog, then list its near misses from the past week."""
    site = Site(spark, snapshot).with_catalog_and_ledger()
    sync(spark, site.root, area=raw_area(spark, snapshot), now=NOW)
    return find_recent_near_misses(site.catalog.read(), now=NOW)


def reload_changed_clips(spark: SparkSession, snapshot: str) -> DataFrame:
    """Reload files that were re-uploaded after being loaded, and return the result per file."""
    site = Site(spark, snapshot).with_catalog_and_ledger()
    return reload_changed(raw_area(spark, snapshot), site.catalog, now=NOW)


def backfill_date_range(spark: SparkSession, snapshot: str) -> DataFrame:
    """Backfill 10 to 31 July from the raw files and return each clip-day's outcome."""
    catalog = Site(spark, snapshot).with_catalog().catalog
    return backfill(
        raw_area(spark, snapshot), catalog, date(2026, 7, 10), date(2026, 7, 31)
    )
