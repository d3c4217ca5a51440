from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from framewell.llm.rows import number_rows, nest_columns
from framewell.llm.sharding import assign_shards, permute, write_shards
from tests.llm.texts import collect_row_counts


@given(st.integers(1, 3000), st.integers(-(2**70), 2**70))
def test_every_seed_produces_valid_permutation(total, seed):
    assert sorted(permute(np.arange(total), total, seed)) == list(range(total))


def test_permuted_position_is_independent_of_other_indices():
    total = 10**13 + 37
    indices = np.arange(0, 10**13, 10**10)
    positions = permute(indices, total, 5)
    assert positions.max() < total and len(set(positions)) == len(indices)
    assert permute(indices[7:8], total, 5) == positions[7]


def test_positions_are_uncorrelated_across_indices_and_seeds():
    indices = np.arange(20_000)
    perm_1 = permute(indices, 20_000, 1)
    perm_2 = permute(indices, 20_000, 2)
    for a, b in [(indices, perm_1), (perm_1[1:], perm_1[:-1]), (perm_1, perm_2)]:
        assert abs(np.corrcoef(a, b)[0, 1]) < 0.03


def test_rejects_out_of_range_indices():
    with pytest.raises(ValueError):
        permute(np.array([5]), 5, 0)


def test_edge_case_rows_get_unique_positions_and_preserve_columns(awkward):
    df = awkward.withColumns(
        {"shard": F.lit("mine"), "tags": F.create_map(F.lit("k"), "lang")}
    )
    sharded_df = assign_shards(df, 4)
    assert sharded_df.columns == [*df.columns, "slot"]
    assert collect_row_counts(
        sharded_df.drop("shard", "slot", "tags")
    ) == collect_row_counts(awkward)
    positions = sorted(row.slot * 4 + row.shard for row in sharded_df.collect())
    assert positions == list(range(awkward.count()))


def test_shard_assignment_depends_on_seed_not_partitioning(spark, set_conf):
    df = spark.range(500).selectExpr("id % 450 AS doc_id", "string(id % 450) AS text")
    expected = collect_row_counts(assign_shards(df, 7, seed=3))
    assert collect_row_counts(assign_shards(df, 7, seed=4)) != expected
    set_conf("spark.sql.shuffle.partitions", 3)
    assert collect_row_counts(assign_shards(df.repartition(5), 7, seed=3)) == expected


def test_row_numbering_splits_skewed_duplicates_across_tasks(spark, set_conf):
    df = nest_columns(
        spark.range(0, 3000, 1, 6).selectExpr("if(id % 3 = 0, id, NULL) AS doc_id")
    )
    expected = collect_row_counts(number_rows(df)[0])
    set_conf("spark.framewell.maxGroupRows", 4)
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", False)
    numbered_rows = (
        number_rows(df)[0].withColumn("task", F.spark_partition_id()).collect()
    )
    assert Counter(row[:2] for row in numbered_rows) == expected
    assert len({row.task for row in numbered_rows if row.row.doc_id is None}) >= 3


def test_shard_files_are_sorted_by_slot(spark, tmp_path, as_if_large):
    write_shards(assign_shards(spark.range(101), 2), str(tmp_path / "shards"))
    for shard, size in enumerate([51, 50]):
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("part-*"))
        assert [n for f in files for n in pq.read_table(f)["slot"].to_pylist()] == [
            *range(size)
        ]


def test_empty_input_returns_no_rows(no_documents):
    assert assign_shards(no_documents, 3).collect() == []
