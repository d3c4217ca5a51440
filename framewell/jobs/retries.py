"""Load jobs that track attempts per file and stop retrying files that keep failing."""

from datetime import datetime

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from framewell.functions.instants import resolve_now
from framewell.functions.keys import RAW_PREFIX
from framewell.jobs.load import SyncResult, sync
from framewell.sources.catalog import CATALOG_PREFIX
from framewell.sources.keyed_table import KeyedTable
from framewell.sources.location import Location
from framewell.sources.raw_area import RawArea

_ATTEMPTS_SCHEMA = (
    "key string, state string, attempts int,"
    " first_attempt_at timestamp, last_attempt_at timestamp, last_error string"
)


def open_attempts_table(catalog_location: Location) -> KeyedTable:
    """Open a catalog's load attempts table. A key's `state` is `done`, `retry` or `given_up`."""
    return KeyedTable(
        catalog_location / "_attempts", StructType.fromDDL(_ATTEMPTS_SCHEMA), ["key"]
    )


def sync_with_retries(
    spark: SparkSession,
    root: str | Location,
    raw_prefix: str = RAW_PREFIX,
    catalog_prefix: str = CATALOG_PREFIX,
    *,
    max_attempts: int = 3,
    area: RawArea | None = None,
    now: datetime | None = None,
) -> SyncResult:
    """Run `sync` once, skipping files that have exhausted their retries, and record each attempt.

    A file that is invalid or unavailable in `max_attempts` runs is never fetched again.
    """
    table = open_attempts_table(Location(spark, root) / catalog_prefix)
    now = resolve_now(now)
    previous = table.read()
    exhausted = previous.filter(F.col("state") == "given_up")
    result = sync(
        spark, root, raw_prefix, catalog_prefix, area=area, now=now, ignored=exhausted
    )

    attempts = F.zeroifnull("attempts") + 1
    is_done = F.col("status").isin("loaded", "empty")
    state = (
        F.when(is_done, "done")
        .when(attempts >= max_attempts, "given_up")
        .otherwise("retry")
    )
    attempted = result.files.filter(F.col("status") != "already_done").join(
        previous, "key", "left"
    )
    table.upsert(
        attempted.select(
            "key",
            state.alias("state"),
            attempts.alias("attempts"),
            F.coalesce("first_attempt_at", F.lit(now)).alias("first_attempt_at"),
            F.lit(now).alias("last_attempt_at"),
            F.when(~is_done, F.coalesce("fault", "status")).alias("last_error"),
        )
    )
    return result
