"""Near-duplicate document detection using SimHash fingerprints of word shingles.

Fingerprints are deduplicated first, so exact duplicates add no comparisons. Two fingerprints within
Hamming distance r match in at least one of r + 1 bands, so only those that share a band are
compared, using bit slicing.
See Manku, Jain and Das Sarma, "Detecting Near-Duplicates for Web Crawling" (2007).
"""

from collections.abc import Iterator
from functools import reduce
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from framewell.llm.bit_slices import BITS, link_buckets
from framewell.llm.rows import (
    checkpoint_and_free_shuffles,
    document_key,
    join_decisions,
    unnest_columns,
    nest_columns,
)
from framewell.operators.batches import rebatch_by_group
from framewell.operators.components import connected_components
from framewell.operators.skew import join_aggregate

_SEED = 42


def _compute_simhash(text: bytes, shingle_size: int) -> int:
    words = text.lower().split()
    shingles = zip(
        *(islice(words, n, None) for n in range(min(shingle_size, len(words))))
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED)), "<u8"
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, BITS)
        .sum(axis=0, dtype=np.uint32)
    )
    return int.from_bytes(
        np.packbits(bit_counts > len(hashes) // 2).tobytes(), "little", signed=True
    )


def simhash_fingerprint(text: Column, shingle_size: int = 3) -> Column:
    """Compute the 64-bit SimHash of the full text, using shingles of `shingle_size` words.

    ASCII letters are lowercased and words are split on ASCII whitespace. A bit is set if it is set
    in more than half of the shingles' XXH64 hashes, counting duplicates. Text shorter than a
    shingle is treated as a single shingle. Null or blank text has fingerprint 0.
    """

    @F.arrow_udf("bigint")
    def simhash(texts: pa.Array) -> pa.Array:
        fingerprints = [
            _compute_simhash(text.as_py() or b"", shingle_size) for text in texts
        ]
        return pa.array(fingerprints, pa.int64())

    return simhash(text.cast("binary"))


def _extend_mask(mask: int, radius: int) -> Column:
    """Split the mask's unset bits into radius + 1 bands and return the mask extended by each."""
    free_bits = [1 << bit for bit in range(BITS - 1)] + [-(1 << BITS - 1)]
    free_bits = [value for value in free_bits if not mask & value]
    masks = (mask | sum(free_bits[band :: radius + 1]) for band in range(radius + 1))
    return F.array(*(F.lit(extended_mask).cast("bigint") for extended_mask in masks))


def _assign_buckets(
    distinct_df: DataFrame, radius: int, max_bucket_size: int
) -> Iterator[DataFrame]:
    """Assign fingerprints to size-limited (`mask`, `key`) buckets so near-duplicates share one.

    Fingerprints in a bucket match on the masked bits. An oversized bucket is split again on bands
    of its remaining bits. The same pigeonhole argument applies, so no matching pair is lost.
    """
    pending_df = distinct_df.select(
        "fingerprint", F.lit(0).cast("bigint").alias("mask")
    )
    masks = [0]
    while True:
        extended_masks = F.coalesce(
            *(F.when(F.col("mask") == m, _extend_mask(m, radius)) for m in masks)
        )
        bucketed_df = pending_df.select(
            "fingerprint", F.explode(extended_masks).alias("mask")
        )
        bucketed_df = bucketed_df.withColumn(
            "key", F.col("fingerprint").bitwiseAND(F.col("mask"))
        )
        can_be_split = BITS - F.bit_count("mask") > radius
        oversized_df = checkpoint_and_free_shuffles(
            bucketed_df.filter(can_be_split)
            .groupBy("mask", "key")
            .count()
            .filter(f"count > {max_bucket_size}")
        )
        masks = oversized_df.agg(F.collect_set("mask")).first()[0]
        if not masks:
            yield bucketed_df
            return
        yield bucketed_df.join(oversized_df, ["mask", "key"], "left_anti")
        pending_df = checkpoint_and_free_shuffles(
            bucketed_df.join(oversized_df, ["mask", "key"], "left_semi")
        )


def _find_bucket_starts(batch: pa.RecordBatch) -> np.ndarray:
    return (
        np.flatnonzero(
            np.diff(batch["mask"].to_numpy()) | np.diff(batch["key"].to_numpy())
        )
        + 1
    )


def cluster_fingerprints(
    distinct_df: DataFrame, radius: int, max_bucket_size: int = 16_384
) -> DataFrame:
    """Map each `fingerprint` to its `root`, the minimum fingerprint in its connected component.

    Roots themselves are omitted. Fingerprints are connected if their Hamming distance is at most
    `radius`. `max_bucket_size` limits how many fingerprints a task compares pairwise and does not
    affect the result.
    """
    if not 0 <= radius < BITS:
        raise ValueError(f"the distance must be from 0 to {BITS - 1} bits")

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, offsets in rebatch_by_group(batches, _find_bucket_starts):
            fingerprints = batch["fingerprint"].to_numpy()
            src, dst = fingerprints[
                link_buckets(fingerprints.view(np.uint64), offsets, radius)
            ]
            yield pa.record_batch({"one": src, "other": dst})

    edges_df = (
        reduce(
            DataFrame.unionByName, _assign_buckets(distinct_df, radius, max_bucket_size)
        )
        .repartition("mask", "key")
        .sortWithinPartitions("key", "mask")
        .mapInArrow(find_edges, "one bigint, other bigint")
    )
    roots_df = connected_components(
        edges_df.withColumn("vicinity", F.shiftright("other", BITS - 16))
    )
    return roots_df.withColumnRenamed("node", "fingerprint")


def _cluster_documents(
    docs: DataFrame, shingle_size: int, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Return each row's fingerprint, and each fingerprint's `first` document and `root`."""
    fingerprints_df = checkpoint_and_free_shuffles(
        docs.select(
            document_key(),
            simhash_fingerprint(F.col("text"), shingle_size).alias("fingerprint"),
        )
    )
    sort_key = F.struct(F.isnull("identity.doc_id").alias("lacks_id"), "identity")
    distinct_df = checkpoint_and_free_shuffles(
        fingerprints_df.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )
    clustered_df = distinct_df.join(
        cluster_fingerprints(distinct_df, max_distance), "fingerprint", "left"
    )
    return fingerprints_df, clustered_df.withColumn(
        "root", F.coalesce("root", "fingerprint")
    )


def near_duplicate_groups(
    docs: DataFrame, shingle_size: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return each row's `doc_id`, its `fingerprint` and the `component_id` of its group.

    Groups are the connected components of documents whose fingerprints are within Hamming distance
    `max_distance`. The `component_id` is the group's minimum ID, and is null only if all its IDs
    are null. Null and blank texts form one group. There is one output row per input row, and
    sharing an ID does not connect documents.
    """
    fingerprints_df, clustered_df = _cluster_documents(docs, shingle_size, max_distance)
    component_ids_df = clustered_df.groupBy("root").agg(
        F.min("first.identity.doc_id").alias("component_id")
    )
    labeled_df = checkpoint_and_free_shuffles(
        join_aggregate(clustered_df, component_ids_df, ["root"]).select(
            "fingerprint", "component_id"
        )
    )
    return fingerprints_df.join(labeled_df, "fingerprint").select(
        "identity.doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_size: int = 3, max_distance: int = 2
) -> DataFrame:
    """Deduplicate to exactly one row per group in `near_duplicate_groups`, keeping all columns.

    The row with the minimum ID is kept, with nulls ordered last. Ties are broken by a hash of the
    text, then by the other columns.
    """
    _, clustered_df = _cluster_documents(docs, shingle_size, max_distance)
    representatives_df = checkpoint_and_free_shuffles(
        clustered_df.groupBy("root").agg(F.min("first")["identity"].alias("identity"))
    )
    other_columns = F.to_json(F.col("row").dropFields("text"))
    row_number = F.row_number().over(
        Window.partitionBy("identity").orderBy(other_columns)
    )
    deduplicated_df = (
        nest_columns(docs, document_key())
        .withColumn("repeat", row_number)
        .filter("repeat = 1")
    )
    return unnest_columns(
        join_decisions(deduplicated_df, representatives_df, ["identity"], "left_semi")
    )
