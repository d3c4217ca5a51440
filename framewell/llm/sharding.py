"""Deterministically shuffle a corpus into shards with equal row counts.

Each row gets a global row number, which a Feistel network permutes. The permuted number determines
both the shard and the position within it, so the assignment follows from the row number and seed
without sorting by a random key or materializing the permutation. See Black and Rogaway, "Ciphers
with Arbitrary Finite Domains" (2002).
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from framewell.llm.rows import number_rows, unnest_columns, nest_columns

_FEISTEL_ROUNDS = 8

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN = 0x9E3779B97F4A7C15
_FIRST_MULTIPLIER = 0xBF58476D1CE4E5B9
_SECOND_MULTIPLIER = 0x94D049BB133111EB


def _mix_bits(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> 30)) * _FIRST_MULTIPLIER
    values = (values ^ (values >> 27)) * _SECOND_MULTIPLIER
    return values ^ (values >> 31)


def permute(row_numbers: np.ndarray, num_rows: int, seed: int) -> np.ndarray:
    """Apply a seeded permutation to row numbers in the range [0, `num_rows`).

    The network's domain is the next power of four. Out-of-range results are permuted again until
    they are back in range (cycle walking), which takes fewer than four passes on average.
    """
    if len(row_numbers) and not 0 <= row_numbers.min() <= row_numbers.max() < num_rows:
        raise ValueError(
            f"row numbers must lie below {num_rows}; did the rows change meanwhile?"
        )
    half_bits = ((num_rows - 1).bit_length() + 1) // 2
    mask = (1 << half_bits) - 1
    keys = _mix_bits(
        np.arange(1, _FEISTEL_ROUNDS + 1, dtype=np.uint64) * _GOLDEN + seed % 2**64
    )

    positions = row_numbers.astype(np.uint64)
    pending = np.arange(len(positions))
    while len(pending):
        left = positions[pending] >> half_bits
        right = positions[pending] & mask
        for key in keys:
            left, right = right, left ^ (_mix_bits(right ^ key) & mask)
        positions[pending] = (left << half_bits) | right
        pending = pending[positions[pending] >= num_rows]
    return positions.astype(np.int64)


def assign_shards(df: DataFrame, num_shards: int, seed: int = 0) -> DataFrame:
    """Add a `shard` column and a `slot` column, the row's contiguous 0-based index in its shard.

    Shard sizes differ by at most one row. The same rows and seed produce the same assignment
    regardless of partitioning. The input is scanned twice and shuffled once. Every row gets a
    unique position, including all-null and duplicate rows. Empty input returns no rows.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    numbered_df, counts_df = number_rows(nest_columns(df))
    num_rows = counts_df.first()["count"] or 0

    @F.arrow_udf("bigint")
    def permute_udf(row_numbers: pa.Array) -> pa.Array:
        return pa.array(permute(row_numbers.to_numpy(), num_rows, seed))

    return unnest_columns(
        numbered_df.withColumn("place", permute_udf("number")),
        shard=(F.col("place") % num_shards).cast("int"),
        slot=F.call_function("div", "place", F.lit(num_shards)),
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write sharded rows to a new Parquet table partitioned by `shard`.

    Multiple tasks can write to one shard. Reading its files in name order returns rows in slot
    order.
    """
    sharded_df.orderBy("shard", "slot").write.partitionBy("shard").parquet(path)
