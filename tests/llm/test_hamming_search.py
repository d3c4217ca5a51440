import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from framewell.llm import hamming_search
from framewell.llm.hamming_search import MultiIndex, find_nearest_codes, sign_code
from tests.llm.texts import collect_row_counts

CODES_SCHEMA = "id bigint, code binary"


def brute_force_knn(queries, codes, k):
    def get_distinct_valid_rows(rows):
        return {
            (code_id, code) for code_id, code in rows if code_id is not None and code
        }

    results = Counter()
    for query_id, query in get_distinct_valid_rows(queries):
        neighbors = sorted(
            ((int.from_bytes(query) ^ int.from_bytes(code)).bit_count(), code_id)
            for code_id, code in get_distinct_valid_rows(codes)
            if len(code) == len(query)
        )
        results.update(
            (query_id, rank, code_id, distance)
            for rank, (distance, code_id) in enumerate(neighbors[:k], 1)
        )
    return results


@pytest.mark.parametrize("segments", [1, 4, 16])
@pytest.mark.parametrize("size", [1, 5, 2000])
def test_multi_index_matches_linear_scan(segments, size):
    rng = np.random.default_rng(size)
    codes = rng.integers(0, 2**16, (size, segments), np.uint16)
    index = MultiIndex(codes)
    for query in [
        codes[0],
        ~codes[0],
        *rng.integers(0, 2**16, (4, segments), np.uint16),
    ]:
        distances = np.bitwise_count(codes ^ query).sum(axis=1)
        top_indices = np.argsort(distances, kind="stable")[:10]
        assert np.array_equal(
            index.nearest(query, 10, 16 * segments),
            [distances[top_indices], top_indices],
        )


def test_search_stops_when_radius_reaches_kth_distance(monkeypatch):
    codes = np.random.default_rng(0).integers(0, 2**16, (5000, 4), np.uint16)
    codes[1] = codes[0] ^ np.uint16([1, 0, 6, 0])
    lookups = []
    original_ranges = hamming_search.ranges
    monkeypatch.setattr(
        hamming_search,
        "ranges",
        lambda *args: lookups.append(args) or original_ranges(*args),
    )
    assert MultiIndex(codes).nearest(codes[0], 2, 64)[0].tolist() == [0, 3]
    assert len(lookups) == 4


@pytest.mark.parametrize("layout", [{}, {"shard_rows": 40, "block_rows": 7}])
def test_matches_brute_force_with_ties_duplicates_and_invalid_rows(spark, layout):
    rng = random.Random(1)
    hot_code = rng.randbytes(8)
    rows = [
        (code_id, hot_code if code_id % 3 == 0 else rng.randbytes(8))
        for code_id in range(300)
    ]
    rows += [(code_id, rng.randbytes(3)) for code_id in range(300, 304)]
    rows += [
        (None, hot_code),
        (320, None),
        (340, b""),
        rows[20],
        (20, rng.randbytes(8)),
    ]
    queries = [row for row in rows if not (row[0] or 0) % 20] + [(999, b"\x01")]
    codes_df = spark.createDataFrame(rows, CODES_SCHEMA).withColumn(
        "shard", F.lit("mine")
    )
    result_df = find_nearest_codes(
        spark.createDataFrame(queries, CODES_SCHEMA), codes_df, 6, **layout
    )
    assert collect_row_counts(result_df) == brute_force_knn(queries, rows, 6)


def test_hot_query_code_does_not_cause_task_skew(spark, monkeypatch):
    code_expr = "unhex(lpad(hex(xxhash64(if(id % 3 = 0, 0, id))), 16, '0')) AS code"
    codes_df = spark.range(600).selectExpr("id", code_expr)
    captured_dfs = []
    original_in_blocks = hamming_search._in_blocks

    def spy_in_blocks(queries_df, blocks):
        captured_dfs.append(original_in_blocks(queries_df, blocks))
        return captured_dfs[-1]

    monkeypatch.setattr(hamming_search, "_in_blocks", spy_in_blocks)
    result_df = find_nearest_codes(codes_df, codes_df, 2, shard_rows=150, block_rows=50)
    assert collect_row_counts(result_df) == brute_force_knn(
        codes_df.collect(), codes_df.collect(), 2
    )
    block_sizes = [
        collect_row_counts(df.select("shard", "block")) for df in captured_dfs
    ]
    assert len(block_sizes) == 2 and all(
        max(sizes.values()) <= 75 for sizes in block_sizes
    )


def test_empty_queries_or_codes_return_no_rows(spark):
    nonempty_df = spark.createDataFrame([(1, b"ab")], CODES_SCHEMA)
    empty_df = spark.createDataFrame([], CODES_SCHEMA)
    assert (
        find_nearest_codes(nonempty_df, empty_df).collect()
        == find_nearest_codes(empty_df, nonempty_df).collect()
        == []
    )


def test_sign_code_sets_bits_for_positive_values(spark):
    vectors = [[1.0, -1.0, 0.0, None, float("nan"), 2.0, 0.5, -0.0, 3.0], [], None]
    df = spark.createDataFrame([(v,) for v in vectors], "v array<float>")
    assert [code for (code,) in df.select(sign_code(F.col("v"))).collect()] == [
        bytes([0b10000110, 0b10000000]),
        None,
        None,
    ]
