"""Ingestion step shared by all loads: decode clip files once and write their rows to the catalog.

Each file is accepted or rejected as a whole. Rows are replaced per clip-day, and if several valid
files contain the same clip-day, the greatest key takes precedence. Large loads are committed in
slices in ascending key order, which preserves that precedence. An interruption loses only the
slice in progress.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from framewell.functions.keys import extract_tier
from framewell.operators.decode import UNAVAILABLE
from framewell.operators.skew import join_aggregate
from framewell.operators.validate import (
    catalog_columns,
    validate_packets,
    count_packets,
)
from framewell.schema import CLIP_DAY_KEY, DETECTIONS
from framewell.session import run_concurrently
from framewell.sources.catalog import Catalog, Change, net_change
from framewell.sources.location import Location
from framewell.sources.quarantine import quarantine_rows
from framewell.sources.raw_area import RawArea
from framewell.sources.scratch import materialize, materialize_split, temporary_folder

SLICE_BYTES = 64 * 2**30

# Minimum size counted for any file, even an empty one, to bound the number of files per slice.
MIN_FILE_BYTES = 64 * 2**10

_SAMPLE_KEYS_PER_SLICE = 64


@dataclass(frozen=True)
class IngestResult:
    """The outcome of ingesting clip files, including the resulting catalog `change`.

    A claim pairs a file with a clip-day it contains. `won` holds the claims selected for writing
    and `lost` holds the rest. `first_fault` holds the `key` and `fault` that halted a strict load.
    """

    won: DataFrame
    lost: DataFrame
    change: Change
    first_fault: Row | None

    def files(self) -> DataFrame:
        """Report `status`, `fault`, `packets`, `rows_stored` and `clip_days` per `key`."""
        claims = self.won.withColumn("stored", F.col("packets")).unionByName(
            self.lost, allowMissingColumns=True
        )
        is_loaded = F.col("status") == "loaded"
        return claims.groupBy("key", "status", "fault").agg(
            F.sum(F.when(is_loaded, F.col("packets")).otherwise(0)).alias("packets"),
            F.sum(F.zeroifnull("stored")).alias("rows_stored"),
            F.count("stored").alias("clip_days"),
        )

    def finished_keys(self) -> DataFrame:
        """Return the keys of loaded and empty files, to be recorded in the ledger."""
        claims = self.won.unionByName(self.lost)
        return (
            claims.filter(F.col("status").isin("loaded", "empty"))
            .select("key")
            .distinct()
        )


def quarantine_files(validation_results: DataFrame, catalog_location: Location) -> None:
    """List each `key` that has a `fault` under `_quarantine/clip_files`."""
    invalid_files = (
        validation_results.filter("fault IS NOT NULL").select("key", "fault").distinct()
    )
    quarantine_rows(
        invalid_files, catalog_location / "_quarantine" / "clip_files", ["key", "fault"]
    )


def _decode_packets(files: DataFrame, dates: tuple[date, date] | None) -> DataFrame:
    packets = (
        validate_packets(files.select("key", "content"))
        .withColumn("tier", extract_tier(F.col("key")))
        .select("key", "packet_index", "fault", *catalog_columns())
    )
    if dates is None:
        return packets
    return packets.filter(F.col("date").between(*dates) | F.col("fault").isNotNull())


def _find_first_fault(packets: DataFrame) -> Row | None:
    faults = packets.filter(F.col("fault") != UNAVAILABLE).select(
        "key", "packet_index", "fault"
    )
    return faults.orderBy("key", "packet_index").first()


def _build_clip_day_claims(packets: DataFrame, first_fault: Row | None) -> DataFrame:
    """Count `packets` per file and clip-day, with the file-level `status` and `fault`."""
    key, fault = F.col("key"), F.col("fault")
    first_fault_key = F.lit(first_fault and first_fault.key).cast("string")
    status = (
        F.when(fault == UNAVAILABLE, UNAVAILABLE)
        .when(key == first_fault_key, "halted")
        .when(key > first_fault_key, "waiting")
        .when(fault.isNotNull(), "failed")
        .when(F.col("packets") == 0, "empty")
        .otherwise("loaded")
    )
    return (
        count_packets(packets, *CLIP_DAY_KEY)
        .select("key", *CLIP_DAY_KEY, "packets", status.alias("status"), "fault")
        .withColumn("fault", F.when(F.col("status").isin("failed", "halted"), fault))
    )


def _resolve_claims(
    claims: DataFrame, prior_claims: DataFrame | None
) -> tuple[DataFrame, DataFrame]:
    is_loaded = F.col("status") == "loaded"
    candidates = claims.filter(is_loaded).select("key", *CLIP_DAY_KEY)
    if prior_claims is not None:
        candidates = candidates.unionByName(prior_claims)
    max_keys = candidates.groupBy(*CLIP_DAY_KEY).agg(F.max("key").alias("winner"))
    claims_with_max_key = join_aggregate(claims, max_keys, CLIP_DAY_KEY, "left")
    return materialize_split(
        claims_with_max_key, is_loaded & (F.col("key") == F.col("winner"))
    )


def _select_winning_rows(packets: DataFrame, lost_claims: DataFrame) -> DataFrame:
    # There are few lost claims, so Spark can usually broadcast them and avoid shuffling packets.
    valid_packets = packets.filter("fault IS NULL AND packet_index IS NOT NULL")
    return valid_packets.join(lost_claims, ["key", *CLIP_DAY_KEY], "left_anti").select(
        *DETECTIONS.names
    )


def ingest_files(
    files: DataFrame,
    catalog: Catalog,
    *,
    strict: bool = False,
    dates: tuple[date, date] | None = None,
    earlier_claims: Callable[[DataFrame], DataFrame] | None = None,
    halted_at: Row | None = None,
) -> IngestResult:
    """Load valid files from a DataFrame of `key` and `content`, and quarantine invalid ones.

    A file's status is `unavailable`, `failed`, `empty` or `loaded`. With `strict`, the first
    invalid file in key order is `halted` and later readable files are `waiting`. With `dates`, only
    rows in that inclusive range are loaded, though each file is still validated in full.
    `earlier_claims` takes clip-days and adds the `key` of matching files from other batches, so
    that deduplication spans batches. `halted_at` is the `first_fault` of an earlier slice.
    """
    with temporary_folder(catalog.spark) as temp_dir:
        packets = materialize(_decode_packets(files, dates), temp_dir)
        first_fault = halted_at or (_find_first_fault(packets) if strict else None)
        claims, prior_claims = _build_clip_day_claims(packets, first_fault), None
        if earlier_claims:
            claims = materialize(claims)
            prior_claims = earlier_claims(claims.select(*CLIP_DAY_KEY))
        won_claims, lost_claims = _resolve_claims(claims, prior_claims)
        clip_days = won_claims.select(
            *CLIP_DAY_KEY, F.col("packets").alias("detections")
        )
        change, _ = run_concurrently(
            catalog.spark,
            lambda: catalog.replace(
                _select_winning_rows(packets, lost_claims), clip_days
            ),
            lambda: quarantine_files(lost_claims, catalog.location),
        )
    return IngestResult(won_claims, lost_claims, change, first_fault)


def _split_into_key_ranges(listing: DataFrame, slice_bytes: int) -> Iterator[DataFrame]:
    """Split a listing into key ranges, choosing boundaries from a size-weighted sample of keys."""
    key = F.col("key")
    bytes_per_sample = slice_bytes // _SAMPLE_KEYS_PER_SLICE + 1
    effective_size = F.greatest("size_bytes", F.lit(MIN_FILE_BYTES))
    sample = listing.filter(
        F.pmod(F.xxhash64(key), F.lit(bytes_per_sample)) < effective_size
    )
    start_key, range_bytes = "", 0
    for sample_key, weight in sorted(
        sample.select(
            key, F.greatest(effective_size, F.lit(bytes_per_sample))
        ).collect()
    ):
        if range_bytes >= slice_bytes:
            yield listing.filter((key >= start_key) & (key < sample_key))
            start_key, range_bytes = sample_key, 0
        range_bytes += weight
    yield listing.filter(key >= start_key)


def take_in_slices(
    raw_area: RawArea,
    listing: DataFrame,
    catalog: Catalog,
    slice_bytes: int = SLICE_BYTES,
    after_slice: Callable[[IngestResult], object] = lambda result: None,
    **options,
) -> IngestResult:
    """Fetch all listed files and load them with `ingest_files`, about `slice_bytes` per commit.

    The stored rows and the result do not depend on the slice size.
    """
    results, first_fault = [], None
    for slice_listing in _split_into_key_ranges(listing, slice_bytes):
        files = raw_area.fetch(slice_listing.select("key"))
        if first_fault:
            # After a halt, nothing more is written and only file availability needs checking.
            empty_files = files.withColumn(
                "content", F.when(F.isnotnull("content"), b"")
            )
            results.append(ingest_files(empty_files, catalog, halted_at=first_fault))
        else:
            results.append(ingest_files(files, catalog, **options))
            after_slice(results[-1])
            first_fault = results[-1].first_fault
    if len(results) == 1:
        return results[0]

    candidates = reduce(
        DataFrame.unionByName, (result.won.drop("winner") for result in results)
    )
    won_claims, superseded_claims = _resolve_claims(candidates, None)
    lost_claims = reduce(
        DataFrame.unionByName, (result.lost for result in results), superseded_claims
    )
    return IngestResult(
        won_claims,
        lost_claims,
        net_change([result.change for result in results]),
        first_fault,
    )
