"""Exact nearest-neighbour search over binary codes, using incremental multi-index hashing.

Each code is split into m 16-bit segments, with one hash table per segment. Step t probes table
t mod m for values that differ from the query's segment in exactly t div m bits. Any code not yet
seen differs in more than t bits, so the search stops once the kth verified distance is at most t.
See Norouzi, Punjani and Fleet, "Fast Search in Hamming Space with Multi-Index Hashing" (2012).
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from framewell.llm.rows import checkpoint_and_free_shuffles
from framewell.operators.batches import ranges
from framewell.operators.skew import join_aggregate
from framewell.session import fixed_task_count

_SEGMENT_BITS = 16


def sign_code(vector: Column) -> Column:
    """Pack a vector into bytes, setting a bit for each positive element. Return null if empty."""

    def pack_hex_byte(start: Column) -> Column:
        elements = (F.nanvl(F.get(vector, start + bit), F.lit(0.0)) for bit in range(8))
        bits = (
            F.when(x > 0, 128 >> bit).otherwise(0) for bit, x in enumerate(elements)
        )
        return F.lpad(F.hex(sum(bits)), 2, "0")

    starts = F.sequence(F.lit(0), F.size(vector) - 1, F.lit(8))
    return F.when(
        F.size(vector) > 0,
        F.unhex(F.array_join(F.transform(starts, pack_hex_byte), "")),
    )


class MultiIndex:
    """Per-segment hash tables over binary codes, each given as a row of 16-bit segments."""

    def __init__(self, codes: np.ndarray) -> None:
        self._size = len(codes)
        self._segments = np.ascontiguousarray(codes.T)
        self._rows = np.argsort(self._segments, axis=1, kind="stable").astype(np.int32)
        values = np.arange(1 << _SEGMENT_BITS)
        self._counts = np.array(
            [np.bincount(s, minlength=len(values)) for s in self._segments]
        )
        self._starts = np.cumsum(self._counts, axis=1) - self._counts
        self._flips = [
            values[np.bitwise_count(values) == r] for r in range(_SEGMENT_BITS + 1)
        ]

    def nearest(
        self, query: np.ndarray, k: int, within: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the distances and row indices of the k nearest codes, up to distance `within`.

        Ties are broken by lowest row index.
        """
        max_results = min(k, self._size)
        top_k = np.empty(0, np.int64)
        step = 0
        while step <= within:
            radius, table_index = divmod(step, len(query))
            buckets = self._flips[radius] ^ query[table_index]
            positions = ranges(
                self._starts[table_index, buckets], self._counts[table_index, buckets]
            )
            rows = self._rows[table_index, positions]
            distances = np.zeros(len(rows), np.int64)
            for segment, value in zip(self._segments, query):
                distances += np.bitwise_count(segment[rows] ^ value)
            in_range = distances <= within
            top_k = np.union1d(
                top_k, distances[in_range] * self._size + rows[in_range]
            )[:k]
            if len(top_k) == max_results:
                within = top_k[-1] // self._size
            step += 1
        return np.divmod(top_k, self._size)


def _segments(codes: pa.Table) -> np.ndarray:
    code_bytes = np.frombuffer(b"".join(codes["code"].to_numpy()), np.uint8).reshape(
        len(codes), -1
    )
    return (
        np.pad(code_bytes, [(0, 0), (0, code_bytes.shape[1] % 2)])
        .copy(order="C")
        .view(np.uint16)
    )


def _select_valid_codes(rows: DataFrame) -> DataFrame:
    codes = rows.select(
        F.col("id").cast("bigint"), "code", F.octet_length("code").alias("width")
    )
    return codes.filter(F.col("id").isNotNull() & (F.col("width") > 0)).distinct()


def _in_blocks(query_codes_df: DataFrame, blocks: int) -> DataFrame:
    """Hash queries into blocks independently of the shard hash, so each shard uses every block."""
    return query_codes_df.withColumn("block", F.pmod(F.hash("code"), F.lit(blocks)))


def _search_shards(
    query_codes_df: DataFrame, index_df: DataFrame, k: int, blocks: int
) -> DataFrame:
    """Find each query's nearest codes in its assigned `shard`, one query block per task."""

    def search_block(queries: pa.Table, codes: pa.Table) -> pa.Table:
        codes = codes.sort_by("id")
        matches = [np.empty((3, 0), np.int64)]
        if len(queries) and len(codes):
            multi_index = MultiIndex(_segments(codes))
            max_distances = queries["within"].to_pylist()
            for query_index, query in enumerate(_segments(queries)):
                distances, rows = multi_index.nearest(
                    query, k, max_distances[query_index]
                )
                matches.append([np.full(len(rows), query_index), rows, distances])
        query_indices, rows, distances = np.hstack(matches)
        return pa.table(
            {
                "code": queries["code"].take(query_indices),
                "neighbor_id": codes["id"].take(rows),
                "distance": distances.astype(np.int32),
            }
        )

    group_keys = ["width", "shard", "block"]
    query_blocks_df = _in_blocks(query_codes_df, blocks)
    replicated_df = index_df.withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    )

    # The data is small but the search is CPU-heavy, so AQE must not coalesce these partitions.
    num_partitions = fixed_task_count(index_df.sparkSession)
    return (
        query_blocks_df.repartition(num_partitions, *group_keys)
        .groupBy(*group_keys)
        .cogroup(
            replicated_df.repartition(num_partitions, *group_keys).groupBy(*group_keys)
        )
        .applyInArrow(search_block, "code binary, neighbor_id bigint, distance int")
    )


def find_nearest_codes(
    queries: DataFrame,
    codes: DataFrame,
    k: int = 10,
    *,
    shard_rows: int = 1_000_000,
    block_rows: int = 100_000,
) -> DataFrame:
    """Find each query's exact k nearest codes by Hamming distance.

    Both inputs have an integer `id` and a binary `code`. Returns `query_id`, `rank` (1-based),
    `neighbor_id` and `distance`. Ties are broken by smallest id, and self-matches are not excluded.

    Codes are hash-partitioned into shards of about `shard_rows`, and a task searches one shard for
    a block of up to about `block_rows` queries. Queries are deduplicated by code, so a very common
    code does not cause skew. Each query first searches the shard its own code hashes to. The kth
    distance found there bounds its search of the other shards.

    Rows with a null id or a null or empty code are ignored. Duplicate rows count once, and an id
    with several codes is queried and matched once per code. Only codes of equal length are
    compared; a query returns fewer than k rows if there are not enough candidates.
    """
    if k < 1:
        raise ValueError("k must be at least 1")

    # Ties are broken by smallest id, so only the k smallest ids per code can appear in the result.
    id_rank = F.row_number().over(Window.partitionBy("code").orderBy("id"))
    index_df = checkpoint_and_free_shuffles(
        _select_valid_codes(codes)
        .withColumn("holder", id_rank)
        .filter(F.col("holder") <= k)
    )
    valid_queries_df = checkpoint_and_free_shuffles(_select_valid_codes(queries))
    query_codes_df = checkpoint_and_free_shuffles(
        valid_queries_df.select("code", "width").distinct()
    )
    num_shards = max(1, math.ceil(index_df.count() / shard_rows))
    parallelism = codes.sparkSession.sparkContext.defaultParallelism
    num_blocks = max(
        math.ceil(query_codes_df.count() / block_rows),
        math.ceil(parallelism / num_shards),
    )

    primary_shard = F.pmod(F.xxhash64("code"), F.lit(num_shards)).cast("int")
    index_df = index_df.drop("holder").withColumn("shard", primary_shard)
    max_distance = F.col("width") * 8
    primary_queries_df = query_codes_df.withColumns(
        {"shard": primary_shard, "within": max_distance}
    )
    candidates_df = _search_shards(
        primary_queries_df, index_df, k, math.ceil(num_blocks / num_shards)
    )
    if num_shards > 1:
        candidates_df = checkpoint_and_free_shuffles(candidates_df)
        kth_distance = F.when(F.count("*") == k, F.max("distance")).alias("kth")
        cross_shard_queries_df = (
            query_codes_df.join(
                candidates_df.groupBy("code").agg(kth_distance), "code", "left"
            )
            .select("code", "width", F.coalesce("kth", max_distance).alias("within"))
            .filter(F.col("within") > 0)
            .withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(num_shards - 1))))
            .filter(F.col("shard") != primary_shard)
        )
        candidates_df = candidates_df.unionByName(
            _search_shards(cross_shard_queries_df, index_df, k, num_blocks)
        )

    rank = F.row_number().over(
        Window.partitionBy("code").orderBy("distance", "neighbor_id")
    )
    top_k_df = candidates_df.withColumn("rank", rank).filter(F.col("rank") <= k)
    return join_aggregate(valid_queries_df, top_k_df, ["code"]).select(
        F.col("id").alias("query_id"), "rank", "neighbor_id", "distance"
    )
