import random
import re
import string
from collections import Counter
from functools import reduce

import numpy as np
import pytest
from pyspark.sql import DataFrame
from xxhash import xxh64_intdigest

from framewell.llm import simhash
from framewell.llm.bit_slices import link_buckets, find_matching_lanes, to_bit_planes
from framewell.llm.simhash import (
    drop_near_duplicates,
    cluster_fingerprints,
    near_duplicate_groups,
)
from tests.llm.texts import (
    make_edge_case_rows,
    collect_row_counts,
    make_documents_df,
    prose,
    with_conflicting_columns,
)


def compute_reference_simhash(text):
    lowercased = (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [words[n : n + 3] for n in range(max(1, len(words) - 2)) if words]
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def compute_reference_components(fingerprints, radius):
    """Map each fingerprint to the smallest one in its connected component.

    Two fingerprints share an edge if their Hamming distance is at most `radius`.
    """
    roots = {}
    for start in sorted(fingerprints):
        stack = [] if start in roots else [start]
        roots.setdefault(start, start)
        while stack:
            current = stack.pop()
            for candidate in fingerprints:
                if (
                    candidate not in roots
                    and ((current ^ candidate) % 2**64).bit_count() <= radius
                ):
                    roots[candidate] = start
                    stack.append(candidate)
    return roots


def make_clustered_fingerprints(seed, size):
    rng = random.Random(seed)
    fingerprints = [rng.getrandbits(64) for _ in range(6)] + [0, 2**64 - 1]
    while len(fingerprints) < size:
        bits_to_flip = rng.sample(range(64), rng.randint(1, 4))
        fingerprints.append(
            rng.choice(fingerprints) ^ sum(1 << bit for bit in bits_to_flip)
        )
    return np.unique(np.array(fingerprints, np.uint64))


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 7, 8, 31, 63])
def test_bit_sliced_search_matches_brute_force_hamming_search(radius):
    fingerprints = make_clustered_fingerprints(radius, 150)[:128]
    probes = np.tile(fingerprints, 2)
    blocks = np.repeat([0, 1], 128)
    lane_masks = np.full(256, 2**64 - 1, np.uint64)
    probe_idx, lane_idx = find_matching_lanes(
        to_bit_planes(fingerprints), probes, blocks, lane_masks, radius
    )
    expected = np.nonzero(
        np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= radius
    )
    assert set(zip(probe_idx % 128, blocks[probe_idx] * 64 + lane_idx)) == set(
        zip(*expected)
    )


def test_links_fingerprints_only_to_component_root_within_bucket():
    fingerprints = make_clustered_fingerprints(1, 500)
    offsets = [0, 1, 64, 65, 300]
    offsets = np.array([*offsets, len(fingerprints)])
    expected = {}
    for bucket in np.split(fingerprints, offsets[1:-1]):
        expected |= compute_reference_components(bucket.tolist(), 3)
    edges = fingerprints[link_buckets(fingerprints, offsets, 3)].T.tolist()
    assert sorted(edges) == sorted([a, b] for a, b in expected.items() if a != b)


@pytest.mark.parametrize("bucket_rows", [12, 10_000])
def test_splitting_oversized_buckets_preserves_components(
    spark, as_if_large, bucket_rows
):
    fingerprints = make_clustered_fingerprints(2, 400).view(np.int64).tolist()
    fingerprints_df = spark.createDataFrame(
        [(fp,) for fp in fingerprints], "fingerprint bigint"
    )
    actual = dict(
        cluster_fingerprints(fingerprints_df.coalesce(2), 2, bucket_rows).collect()
    )
    assert actual == {
        a: b for a, b in compute_reference_components(fingerprints, 2).items() if a != b
    }


def test_bucket_size_does_not_exceed_limit(spark):
    skewed_df = spark.range(2000).toDF("fingerprint")
    buckets = reduce(
        DataFrame.union, simhash._assign_buckets(skewed_df, 2, 100)
    ).groupBy("mask", "key")
    assert buckets.count().agg({"count": "max"}).first()[0] <= 100


def make_rows_with_near_duplicates():
    base_text = prose(9, 3000)
    variants = [
        base_text.upper(),
        f"Hello {base_text}",
        f"{base_text} bye",
        base_text.replace(" ", "\n"),
    ]
    return make_edge_case_rows() + [
        (200 - n, text, "en", "a") for n, text in enumerate([base_text, *variants])
    ]


def compute_reference_groups(rows):
    fingerprints = [compute_reference_simhash(row[1]) for row in rows]
    roots = compute_reference_components(set(fingerprints), 2)
    root_id_pairs = [
        (roots[fp], row[0]) for fp, row in zip(fingerprints, rows) if row[0] is not None
    ]
    group_ids = dict(sorted(root_id_pairs, reverse=True))
    return [
        (row[0], fp, roots[fp], group_ids.get(roots[fp]))
        for fp, row in zip(fingerprints, rows)
    ]


def test_groups_match_brute_force(spark):
    rows = make_rows_with_near_duplicates()
    groups_df = near_duplicate_groups(
        with_conflicting_columns(make_documents_df(spark, rows), "fingerprint")
    )
    expected = Counter(
        (doc_id, fp, group_id)
        for doc_id, fp, _, group_id in compute_reference_groups(rows)
    )
    assert (
        Counter(
            (doc_id, fp % 2**64, group_id)
            for doc_id, fp, group_id in groups_df.collect()
        )
        == expected
    )
    assert {
        group_id for doc_id, _, group_id in expected if doc_id in range(196, 201)
    } == {196}


def test_keeps_exactly_one_row_per_group(spark, as_if_large):
    rows = make_rows_with_near_duplicates()
    docs = with_conflicting_columns(make_documents_df(spark, rows), "repeat", "root")
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes and collect_row_counts(
        deduped_df
    ) <= collect_row_counts(docs)
    group_ids = {
        root: group_id for *_, root, group_id in compute_reference_groups(rows)
    }
    assert Counter(row.doc_id for row in deduped_df.collect()) == Counter(
        group_ids.values()
    )


def test_empty_input_returns_no_rows(no_documents):
    assert near_duplicate_groups(no_documents).collect() == []
    assert drop_near_duplicates(no_documents).collect() == []
