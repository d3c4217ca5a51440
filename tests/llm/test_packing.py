from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from framewell.llm.packing import (
    assemble_sequences,
    chunk_documents,
    pack_pieces,
    plan_sequences,
)
from tests.llm.texts import (
    make_edge_case_rows,
    collect_row_counts,
    with_conflicting_columns,
)


def pack_sequentially(lengths, capacity):
    large_lengths = sorted(n for n in lengths if 3 * n > capacity)
    sequences = []
    while large_lengths:
        sequences.append([large_lengths.pop()])
        if candidate_lengths := [
            n for n in large_lengths if n + sequences[-1][0] <= capacity
        ]:
            large_lengths.remove(candidate_lengths[-1])
            sequences[-1].append(candidate_lengths[-1])
    for length in sorted((n for n in lengths if 3 * n <= capacity), reverse=True):
        if candidate_sequences := [s for s in sequences if sum(s) + length <= capacity]:
            max(candidate_sequences, key=sum).append(length)
        else:
            sequences.append([length])
    return sorted(map(sum, sequences))


def validate_and_get_packed_lengths(placements):
    """Assert (sequence, offset, length) entries are contiguous; return sorted sequence lengths."""
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert list(sequence_lengths) == list(range(len(sequence_lengths)))
    return sorted(sequence_lengths.values())


@given(st.data(), st.integers(1, 40))
def test_plan_matches_sequential_packing(data, capacity):
    counts = data.draw(st.dictionaries(st.integers(1, capacity), st.integers(1, 12)))
    placements = [
        (
            p.first_sequence + n // p.each,
            p.first_offset + n % p.each * p.length,
            p.length,
        )
        for p in plan_sequences(counts, capacity)
        for n in range(p.count)
    ]
    assert Counter(length for *_, length in placements) == counts
    assert validate_and_get_packed_lengths(placements) == pack_sequentially(
        list(Counter(counts).elements()), capacity
    )


def test_plan_size_is_bounded_for_large_corpus():
    counts = dict(
        enumerate(np.random.default_rng(0).integers(1, 10**9, 4096).tolist(), 1)
    )
    plan = plan_sequences(counts, 4096)
    assert sum(placement.count for placement in plan) == sum(counts.values())
    assert len(plan) < 20_000


def test_chunks_match_tokenized_documents(awkward, library_tokenizer):
    expected = Counter()
    for doc_id, text, *_ in make_edge_case_rows():
        ids = [*library_tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for chunk_index, start in enumerate(range(0, len(ids), 100)):
            chunk = np.array(ids[start : start + 100], "<u4")
            expected[doc_id, chunk_index, start, len(chunk), chunk.tobytes()] += 1
    assert collect_row_counts(chunk_documents(awkward, 100, end_id=1)) == expected


def test_sequences_contain_each_chunk_at_assigned_offset(awkward, as_if_large):
    chunks_df = with_conflicting_columns(
        chunk_documents(awkward, 300, end_id=1), "offset", "each"
    )
    packed_df = pack_pieces(chunks_df, 300)
    rows = packed_df.collect()
    assert collect_row_counts(
        packed_df.drop("sequence_id", "offset")
    ) == collect_row_counts(chunks_df.drop("offset"))
    placements = [(row.sequence_id, row.offset, row.length) for row in rows]
    assert validate_and_get_packed_lengths(placements) == pack_sequentially(
        [row.length for row in rows], 300
    )

    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    for row in rows:
        sequence = sequences[row.sequence_id]
        assert sequence.ids[4 * row.offset :].startswith(row.ids)
        assert sequence.doc_ids[sequence.offsets.index(row.offset)] == row.doc_id


def test_packing_is_independent_of_partitioning(spark, set_conf):
    chunks_df = spark.range(400).selectExpr(
        "id", "if(id % 3 = 0, 7, id % 50 + 1) AS length"
    )
    expected = collect_row_counts(pack_pieces(chunks_df, 50))
    set_conf("spark.sql.shuffle.partitions", 3)
    assert collect_row_counts(pack_pieces(chunks_df.repartition(5), 50)) == expected


@pytest.mark.parametrize("length", ["0", "51", "NULL"])
def test_rejects_invalid_lengths(spark, length):
    with pytest.raises(ValueError):
        pack_pieces(spark.sql(f"SELECT int({length}) AS length"), 50)


def test_empty_input_returns_no_rows(no_documents):
    assert pack_pieces(chunk_documents(no_documents, 10, end_id=1), 10).collect() == []
