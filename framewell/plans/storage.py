"""Plans that write, register and maintain the catalog and its ledger."""

from datetime import UTC, date, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from framewell.analytics.folders import describe_partitions, count_files_per_date
from framewell.jobs.load import skip_backlog
from framewell.jobs.maintenance import apply_rewrites, compact_catalog, remove_orphans
from framewell.jobs.summary_table import SummaryTable
from framewell.operators import ledger_lines
from framewell.plans.inputs import (
    MONTH_START,
    NOW,
    TODAY,
    Site,
    detections,
    read_numbered_ledger_lines,
    raw_area,
)
from framewell.schema import CLIP_KEY, HITS, NEAR_MISSES
from framewell.sources.named_table import drop_table, register_table, set_clock
from framewell.sources.scratch import materialize
from framewell.sources.snapshot import read_table

TABLE_START_DATE = date(2026, 7, 1)
QUERY_TIMES = (
    datetime(2026, 8, 12, 23, 59, 59, tzinfo=UTC),
    datetime(2026, 8, 13, tzinfo=UTC),
    datetime(2026, 8, 16, 12, tzinfo=UTC),
)


def _database_name(site: Site) -> str:
    return site.root.name.replace("-", "_")


def _register_catalog_table(
    spark: SparkSession, site: Site, today: date = TODAY
) -> str:
    return register_table(
        spark,
        site.catalog.data,
        _database_name(site),
        start_date=TABLE_START_DATE,
        today=today,
        database_location=site.root / "warehouse",
    )


def catalog_partitioned_write(spark: SparkSession, snapshot: str) -> DataFrame:
    """Write the detections partitioned by date, then read back and describe each partition."""
    return describe_partitions(Site(spark, snapshot).with_catalog().catalog)


def replace_clips(spark: SparkSession, snapshot: str) -> DataFrame:
    """Upsert the reprocessed clips into the catalog and return all catalog rows."""
    catalog = Site(spark, snapshot).with_catalog().catalog
    apply_rewrites(catalog, read_table(spark, snapshot, "redone_detections"))
    return catalog.read()


def clip_summary_refresh(spark: SparkSession, snapshot: str) -> DataFrame:
    """Build the clip summary, apply the reprocessed clips, and return the refreshed summary."""
    catalog = Site(spark, snapshot).with_catalog().catalog
    reprocessed_df = read_table(spark, snapshot, "redone_detections")
    summary = SummaryTable(catalog)
    summary.build()
    apply_rewrites(catalog, reprocessed_df)
    summary.refresh(reprocessed_df)
    return summary.read()


def orphan_cleanup(spark: SparkSession, snapshot: str) -> DataFrame:
    """Remove clips whose video is missing, and count retained and removed rows per date."""
    catalog = Site(spark, snapshot).with_catalog().catalog
    removed_counts = (
        remove_orphans(catalog, raw_area(spark, snapshot))
        .groupBy("date")
        .agg(
            F.sum("detections").alias("rows_removed"),
            F.count("*").alias("clips_removed"),
        )
    )
    retained_counts = (
        catalog.read().groupBy("date").agg(F.count("*").alias("rows_kept"))
    )
    return retained_counts.join(removed_counts, "date", "full").fillna(0)


def catalog_compaction(spark: SparkSession, snapshot: str) -> DataFrame:
    """Load the catalog tier by tier, compact the resulting small files, and summarize each date."""
    catalog = Site(spark, snapshot).catalog
    detections_df = detections(spark, snapshot)
    tier = F.col("tier")
    for tier_filter in (
        tier == HITS,
        tier == NEAR_MISSES,
        ~tier.isin(HITS, NEAR_MISSES),
    ):
        catalog.append(detections_df.filter(tier_filter))
    file_counts_before = materialize(
        count_files_per_date(catalog).toDF("date", "files_before")
    )
    compact_catalog(catalog)
    return (
        catalog.read()
        .groupBy("date")
        .agg(
            F.count("*").alias("detections"),
            F.count_distinct(*CLIP_KEY).alias("clips"),
            F.sum("frame_id").alias("frame_sum"),
        )
        .join(file_counts_before, "date")
        .join(count_files_per_date(catalog).toDF("date", "files_after"), "date")
    )


def external_table_register(spark: SparkSession, snapshot: str) -> DataFrame:
    """Register the catalog table twice, drop and re-register it, then query it by name."""
    site = Site(spark, snapshot).with_catalog()
    _register_catalog_table(spark, site)
    _register_catalog_table(spark, site)
    drop_table(spark, _database_name(site))
    return (
        spark.table(_register_catalog_table(spark, site))
        .groupBy("date", "tier")
        .agg(
            F.count("*").alias("detections"),
            F.count_distinct("session_id", "clip_id").alias("clips"),
            F.min("timestamp").alias("first_at"),
            F.max("timestamp").alias("last_at"),
        )
    )


def new_partition_visibility(spark: SparkSession, snapshot: str) -> DataFrame:
    """Write the catalog in two stages, counting the registered table's rows per date after each."""
    site = Site(spark, snapshot)
    detections_df = detections(spark, snapshot)
    is_before_cutoff = F.col("timestamp") < datetime(2026, 8, 1, 12, tzinfo=UTC)

    def count_visible_rows(stage: int) -> DataFrame:
        daily_counts = (
            spark.table(table).groupBy("date").agg(F.count("*").alias("detections"))
        )
        return daily_counts.select(F.lit(stage).alias("stage"), "*")

    site.catalog.append(detections_df.filter(is_before_cutoff))
    table = _register_catalog_table(spark, site)
    first_stage_counts = materialize(count_visible_rows(1))
    site.catalog.append(detections_df.filter(~is_before_cutoff))
    return first_stage_counts.unionByName(count_visible_rows(2))


def table_day_rollover(spark: SparkSession, snapshot: str) -> DataFrame:
    """Register the catalog table once, and count its rows per date before and after midnight."""
    table = _register_catalog_table(
        spark, Site(spark, snapshot).with_catalog(), QUERY_TIMES[0].date()
    )

    def count_visible_rows_at(query_time: datetime) -> DataFrame:
        set_clock(spark, table, query_time)
        daily_counts = (
            spark.table(table).groupBy("date").agg(F.count("*").alias("detections"))
        )
        return materialize(
            daily_counts.select(F.lit(query_time).alias("asked_at"), "*")
        )

    return reduce(DataFrame.unionByName, map(count_visible_rows_at, QUERY_TIMES))


def ledger_keys(spark: SparkSession, snapshot: str) -> DataFrame:
    """Read the keys recorded in the ledger, quarantining corrupt lines."""
    return Site(spark, snapshot).with_ledger().ledger.marks(quarantine=True)


def ledger_damaged_lines(spark: SparkSession, snapshot: str) -> DataFrame:
    """List the corrupt ledger lines that would fail a strict read, by file and line number."""
    return ledger_lines.filter_corrupt_lines(
        read_numbered_ledger_lines(spark, snapshot)
    )


def ledger_append(spark: SparkSession, snapshot: str) -> DataFrame:
    """Mark the backlog from before this month as processed, twice, and read the ledger back."""
    ledger = Site(spark, snapshot).with_ledger().ledger
    area = raw_area(spark, snapshot)
    for _ in range(2):
        skip_backlog(area, ledger, MONTH_START, now=NOW)
    return ledger.marks().select(
        "key", "marks", F.col("last_processed_at").alias("processed_at")
    )


def ledger_compaction(spark: SparkSession, snapshot: str) -> DataFrame:
    """Compact the ledger files to one entry per key and return the entries."""
    ledger = Site(spark, snapshot).with_ledger_files().ledger
    ledger.compact()
    return ledger.entries()
