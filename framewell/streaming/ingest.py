"""Streaming ingestion into a catalog, from clip files or from the live feed."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from framewell.functions.keys import RAW_PREFIX
from framewell.jobs.intake import SLICE_BYTES, ingest_files
from framewell.jobs.load import open_lineage_table, sync
from framewell.operators.validate import normalize_feed
from framewell.session import run_concurrently
from framewell.sources.catalog import CATALOG_PREFIX, Catalog
from framewell.sources.ledger import Ledger
from framewell.sources.location import Location, unique_name
from framewell.sources.quarantine import quarantine_rows
from framewell.sources.raw_area import RawArea, TableArea
from framewell.sources.scratch import materialize, create_scratch_folder
from framewell.streaming.runner import RunningJob, start_stream


def start_upload_ingestion(
    spark: SparkSession,
    root: str | Location,
    raw_prefix: str = RAW_PREFIX,
    catalog_prefix: str = CATALOG_PREFIX,
    *,
    open_area: Callable[[], RawArea | None] = lambda: None,
    slice_bytes: int = SLICE_BYTES,
    **trigger: bool | str,
) -> RunningJob:
    """Ingest clip files as they arrive in a folder tree, polling once a minute by default.

    At each trigger, tasks list the tree and the listing is joined with the ledger, as in `sync`.
    No file is skipped because of its size, name or age, and the ledger is the only persisted
    progress. For each clip-day, the greatest file key takes precedence regardless of arrival order.

    `open_area` is called at each trigger and can return a raw area with the latest inventory.
    """
    catalog = Catalog(spark, Location(spark, root) / catalog_prefix)
    lineage_table = open_lineage_table(catalog.location / "_streams" / "uploads")

    def run_sync(tick_df: DataFrame, batch_id: int) -> None:
        options = {
            "area": open_area(),
            "slice_bytes": slice_bytes,
            "owners": lineage_table,
        }
        sync(spark, root, raw_prefix, catalog_prefix, **options)

    rate_df = spark.readStream.load(format="rate-micro-batch", rowsPerBatch=1)
    trigger = trigger or {"processingTime": "1 minute"}
    return RunningJob(
        start_stream(rate_df, run_sync, create_scratch_folder(spark), **trigger),
        catalog.read,
    )


def load_arriving_files(
    objects: DataFrame,
    catalog_location: str | Location,
    raw_prefix: str = RAW_PREFIX,
    *,
    skip_recorded: bool = True,
    **trigger: bool | str,
) -> RunningJob:
    """Ingest a stream of raw objects, producing the same catalog as a single batch load.

    The job tracks the source file of each clip-day, so the greatest file key takes precedence
    regardless of arrival order. Retries are idempotent: a batch overwrites its own clip-days.

    `skip_recorded` excludes files already in the ledger at startup, at the cost of an anti-join
    in each batch. It is not needed if this stream has always been the catalog's only loader.
    """
    catalog = Catalog(objects.sparkSession, catalog_location)
    ledger = Ledger(objects.sparkSession, catalog_location)
    state_dir = catalog.location / "_streams" / "clip_files"
    lineage_table = open_lineage_table(state_dir / "owners")

    def ingest_batch(batch_df: DataFrame, batch_id: int) -> None:
        result = ingest_files(
            batch_df,
            catalog,
            earlier_claims=lambda clip_days: lineage_table.read(
                before=batch_id, keys=clip_days
            ),
        )
        lineage_table.upsert(result.won, batch_id)
        ledger.append(result.finished_keys())

    files_df = TableArea(objects).clip_files(raw_prefix)
    if skip_recorded and ledger.folder.exists():
        files_df = files_df.join(materialize(ledger.keys()), "key", "left_anti")
    return RunningJob(
        start_stream(files_df, ingest_batch, state_dir / "progress", **trigger),
        catalog.read,
    )


def _get_checkpoint_id(checkpoint_dir: Location) -> str:
    """Get or create a unique checkpoint ID, so batch IDs from a fresh start don't collide."""
    identity_dir = checkpoint_dir / "identity"
    if not identity_dir.glob():
        (identity_dir / unique_name()).make_folder()
    return identity_dir.glob()[0]


def append_feed(
    feed: DataFrame, catalog_location: str | Location, **trigger: bool | str
) -> RunningJob:
    """Append each loadable feed record to a catalog exactly once, however late it arrives.

    Rejected records go to `_quarantine/feed` with the reason. Each commit's change ID includes the
    batch ID, so a batch committed just before a shutdown is recognised when it is retried.
    """
    catalog = Catalog(feed.sparkSession, catalog_location)
    checkpoint_dir = catalog.location / "_streams" / "feed" / "progress"
    checkpoint_id = _get_checkpoint_id(checkpoint_dir)

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        valid_df, rejected_df = normalize_feed(batch_df)
        run_concurrently(
            batch_df.sparkSession,
            lambda: catalog.append(
                valid_df, change_id=f"{checkpoint_id}-batch-{batch_id}"
            ),
            lambda: quarantine_rows(
                rejected_df, catalog.location / "_quarantine" / "feed", ["feed_id"]
            ),
        )

    return RunningJob(
        start_stream(feed, append_batch, checkpoint_dir, **trigger), catalog.read
    )
