"""Load jobs from the raw area into the catalog: incremental loads, reloads and backfills.

Data is committed before its ledger entries are written, and loading a file overwrites the clip-days
it contains. Loads are therefore idempotent, and an interrupted load can be rerun. Each load takes
`slice_bytes`, the approximate size of a batch of clip files that is committed and recorded at once.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from framewell.analytics.clips import summarize_clip_days
from framewell.functions.instants import as_utc
from framewell.functions.keys import RAW_PREFIX, is_clip_key
from framewell.jobs.intake import (
    SLICE_BYTES,
    IngestResult,
    quarantine_files,
    take_in_slices,
)
from framewell.operators.validate import judge_files
from framewell.schema import CLIP_KEY, CLIP_DAY_KEY, DETECTIONS, RAW_OBJECTS
from framewell.session import is_known_empty, empty_dataframe
from framewell.sources.catalog import CATALOG_PREFIX, Catalog, Change
from framewell.sources.keyed_table import KeyedTable
from framewell.sources.ledger import Ledger
from framewell.sources.location import Location
from framewell.sources.raw_area import FolderArea, RawArea
from framewell.sources.scratch import materialize, materialize_likely_empty


@dataclass(frozen=True)
class SyncResult:
    """The result of one sync run.

    `files` has one row per listed clip key, with `status`, `fault`, `packets`, `rows_stored` and
    `clip_days`. `clip_days` lists the clip-days the run wrote, `files_written` their data files and
    `ledger_files_written` the new ledger files.
    """

    files: DataFrame
    clip_days: DataFrame
    files_written: Sequence[str] = ()
    ledger_files_written: Sequence[str] = ()

    def totals(self) -> DataFrame:
        """Count the processed, already done and rejected files and the clip-days written."""
        status = F.col("status")
        return self.files.agg(
            F.count_if(status.isin("loaded", "empty")).alias("processed"),
            F.count_if(status == "already_done").alias("already_done"),
            F.count_if(~status.isin("loaded", "empty", "already_done")).alias(
                "rejected"
            ),
            F.zeroifnull(F.sum("clip_days")).alias("clip_days_written"),
        )


class FaultyClipError(RuntimeError):
    """Raised on an invalid file in strict mode. `result` describes what was committed before it."""

    def __init__(self, key: str, fault: str, result: SyncResult) -> None:
        super().__init__(f"the load halted at {key}: {fault}")
        self.key = key
        self.fault = fault
        self.result = result


def _list_clip_files(area: RawArea, raw_prefix: str) -> DataFrame:
    return area.listing(raw_prefix).filter(is_clip_key(F.col("key"), raw_prefix))


def _report_unread_files(keys: DataFrame, status: Column | str) -> DataFrame:
    """Build status rows with zero counts for files that a run did not read."""
    zero = F.lit(0).cast("long")
    return keys.select(
        "key",
        F.lit(status).alias("status"),
        F.lit(None).cast("string").alias("fault"),
        *(zero.alias(name) for name in ("packets", "rows_stored", "clip_days")),
    )


def open_lineage_table(location: Location) -> KeyedTable:
    """Open the table that maps each stored clip-day to the `key` of its source file."""
    schema = StructType(
        [RAW_OBJECTS["key"], *(DETECTIONS[name] for name in CLIP_DAY_KEY)]
    )
    return KeyedTable(location, schema, ["date", *CLIP_KEY])


def sync(
    spark: SparkSession,
    root: str | Location,
    raw_prefix: str = RAW_PREFIX,
    catalog_prefix: str = CATALOG_PREFIX,
    *,
    area: RawArea | None = None,
    dry_run: bool = False,
    strict: bool = False,
    strict_ledger: bool = False,
    now: datetime | None = None,
    after_data: Callable[[Change], None] | None = None,
    slice_bytes: int = SLICE_BYTES,
    owners: KeyedTable | None = None,
    ignored: DataFrame | None = None,
) -> SyncResult:
    """Load the clip files that are not yet in the ledger, then record them.

    Invalid files are quarantined and, like unavailable ones, left unrecorded, so the next run
    retries them. An empty or missing raw area is a no-op, and a run with no pending files returns
    right after comparing the listing with the ledger.

    Args:
        root: The storage root that contains both prefixes.
        area: The source of uploads. Defaults to the directory tree under `root`.
        dry_run: Only report files as `pending` or `already_done`.
        strict: Commit the files before the first invalid one by key, then raise `FaultyClipError`.
        strict_ledger: Raise `DamagedLedgerError` instead of quarantining corrupt ledger lines.
        now: The timestamp to record. Defaults to the current time.
        after_data: Called after a batch's data is committed and before its ledger entries are
            written. If it raises, the entries are not written and the next run repeats the batch,
            so the callback has at-least-once semantics.
        owners: Lineage table that tracks the source file of each clip-day, so that a file with a
            smaller key cannot overwrite it in a later run.
        ignored: Each `key` in this table is excluded from the listing.
    """
    root = Location(spark, root)
    area = area or FolderArea(spark, root)
    catalog = Catalog(spark, root / catalog_prefix)
    ledger = Ledger(spark, root / catalog_prefix)
    listing = _list_clip_files(area, raw_prefix).select("key", "size_bytes")
    if ignored is not None:
        listing = listing.join(ignored, "key", "left_anti")
    processed_keys = ledger.keys(strict=strict_ledger, quarantine=not dry_run)
    empty_clip_days = empty_dataframe(spark, DETECTIONS).select(*CLIP_DAY_KEY)

    if dry_run:
        flagged = listing.join(
            processed_keys.withColumn("done", F.lit(True)), "key", "left"
        )
        status = F.when(F.col("done"), "already_done").otherwise("pending")
        return SyncResult(_report_unread_files(flagged, status), empty_clip_days)

    pending = materialize_likely_empty(listing.join(processed_keys, "key", "left_anti"))
    if is_known_empty(pending):
        return SyncResult(
            _report_unread_files(listing, "already_done"), empty_clip_days
        )

    ledger_files = []

    def record_batch(batch: IngestResult) -> None:
        if after_data is not None:
            after_data(batch.change)
        if owners is not None:
            owners.upsert(batch.won)
        ledger_files.extend(ledger.append(batch.finished_keys(), now))

    get_lineage = owners and (lambda clip_days: owners.read(keys=clip_days))
    ingested = take_in_slices(
        area,
        pending,
        catalog,
        slice_bytes,
        record_batch,
        strict=strict,
        earlier_claims=get_lineage,
    )

    skipped = _report_unread_files(
        listing.join(pending, "key", "left_anti"), "already_done"
    )
    result = SyncResult(
        files=ingested.files().unionByName(skipped),
        clip_days=ingested.won.select(*CLIP_DAY_KEY),
        files_written=ingested.change.files_written,
        ledger_files_written=ledger_files,
    )
    if ingested.first_fault is not None:
        raise FaultyClipError(
            ingested.first_fault.key, ingested.first_fault.fault, result
        )
    return result


def reload_changed(
    area: RawArea,
    catalog: Catalog,
    raw_prefix: str = RAW_PREFIX,
    now: datetime | None = None,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Reload the files that were modified after their latest recorded load.

    Returns one row per changed file, with its `status` (`unavailable`, `failed`, `empty` or
    `reloaded`) and the number of catalog rows it wrote and replaced.
    """
    ledger = Ledger(catalog.spark, catalog.location)
    last_loads = ledger.marks().select(
        "key", F.col("last_processed_at").alias("processed_at")
    )
    changed = materialize(
        _list_clip_files(area, raw_prefix)
        .join(last_loads, "key")
        .filter(F.col("modified_at") > F.col("processed_at"))
    )
    ingested = take_in_slices(
        area,
        changed,
        catalog,
        slice_bytes,
        lambda batch: ledger.append(batch.finished_keys(), now),
    )

    replaced_counts = (
        summarize_clip_days(ingested.change.superseded_rows())
        .join(ingested.won, list(CLIP_DAY_KEY))
        .groupBy("key")
        .agg(F.sum("detections").alias("rows_replaced"))
    )
    return (
        changed.join(ingested.files(), "key")
        .join(replaced_counts, "key", "left")
        .replace("loaded", "reloaded", "status")
        .select(
            "key",
            "modified_at",
            "processed_at",
            "status",
            "rows_stored",
            F.zeroifnull("rows_replaced").alias("rows_replaced"),
        )
    )


def backfill(
    area: RawArea,
    catalog: Catalog,
    first: date,
    last: date,
    raw_prefix: str = RAW_PREFIX,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Rebuild the capture dates from `first` through `last` using all valid clip files.

    The ledger is neither read nor updated, as a file may also have rows outside the range.
    Returns each clip-day now in the range, with its `outcome`: `replaced`, `added` or `kept`.
    """
    if first > last:
        raise ValueError(f"the first date, {first}, lies after the last, {last}")
    listing = _list_clip_files(area, raw_prefix)
    ingested = take_in_slices(area, listing, catalog, slice_bytes, dates=(first, last))

    written = ingested.won.select(*CLIP_DAY_KEY, F.lit(True).alias("written"))
    previous = ingested.change.superseded_rows().select(
        *CLIP_DAY_KEY, F.lit(True).alias("stored")
    )
    outcome = (
        F.when(F.col("written").isNull(), "kept")
        .when(F.col("stored"), "replaced")
        .otherwise("added")
    )
    return (
        summarize_clip_days(catalog.read().filter(F.col("date").between(first, last)))
        .join(written, list(CLIP_DAY_KEY), "left")
        .join(previous.distinct(), list(CLIP_DAY_KEY), "left")
        .select(
            *CLIP_DAY_KEY, outcome.alias("outcome"), "detections", "first_at", "last_at"
        )
    )


def validate_files(
    area: RawArea, catalog: Catalog, raw_prefix: str = RAW_PREFIX
) -> DataFrame:
    """Validate every readable clip file without loading it, and quarantine the invalid ones."""
    files = area.clip_files(raw_prefix).filter(F.col("content").isNotNull())
    validation_results = materialize(judge_files(files))
    quarantine_files(validation_results, catalog.location)
    return validation_results


def skip_backlog(
    area: RawArea,
    ledger: Ledger,
    uploaded_before: datetime,
    raw_prefix: str = RAW_PREFIX,
    now: datetime | None = None,
) -> None:
    """Mark files older than `uploaded_before` as processed without loading them."""
    old = _list_clip_files(area, raw_prefix).filter(
        F.col("modified_at") < as_utc(uploaded_before)
    )
    ledger.append(
        materialize(old.select("key").join(ledger.keys(), "key", "left_anti")), now
    )
