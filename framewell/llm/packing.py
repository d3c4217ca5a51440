"""Bin-pack documents into training sequences without splitting those that fit in one sequence.

A sequence holds at most two pieces longer than a third of its capacity, so those are paired first:
the longest piece with the longest one that still fits. The shorter pieces are then placed using
best-fit decreasing.

Pieces of equal length are interchangeable. The plan is therefore built from a length histogram and
run-length encodes sequences with the same layout, so its size depends on the capacity rather than
the corpus size. The result is the same as placing every piece individually.
"""

from bisect import bisect_left, bisect_right, insort
from collections.abc import Mapping
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from framewell.llm.rows import (
    checkpoint_and_free_shuffles,
    number_rows,
    unnest_columns,
    nest_columns,
)
from framewell.llm.tokenizer import (
    ID_TYPE,
    TEXT_BYTES_PER_BATCH,
    WordEncoder,
    read_tokenizer,
)
from framewell.operators.batches import Batches, split_batches_by_size


class Placement(NamedTuple):
    """Assignment of `count` equal-length pieces, starting at `first_piece`, `each` per sequence."""

    length: int
    first_piece: int
    count: int
    each: int
    first_sequence: int
    first_offset: int


class _SequenceRun(NamedTuple):
    """Consecutive sequences with the same layout, each with `gap` tokens of free space."""

    gap: int
    first: int
    count: int


class _PackingPlan:
    """Planner state: placements so far, unplaced piece counts and runs sorted by free space."""

    def __init__(self, counts: Mapping[int, int], capacity: int) -> None:
        self.placements: list[Placement] = []
        self._capacity = capacity
        self._counts = counts
        self._left = dict(counts)
        self._runs: list[_SequenceRun] = []
        self._sequences = 0

    def _open(self, count: int) -> _SequenceRun:
        self._sequences += count
        return _SequenceRun(self._capacity, self._sequences - count, count)

    def _put(self, run: _SequenceRun, length: int, per_sequence: int) -> _SequenceRun:
        n_placed = self._counts[length] - self._left[length]
        offset = self._capacity - run.gap
        self.placements.append(
            Placement(
                length,
                n_placed,
                per_sequence * run.count,
                per_sequence,
                run.first,
                offset,
            )
        )
        self._left[length] -= per_sequence * run.count
        return run._replace(gap=run.gap - per_sequence * length)

    def match_large(self) -> None:
        """Place large pieces in new sequences, pairing the longest with the longest that fits."""
        remaining = self._left
        lengths = sorted(
            n for n in remaining if remaining[n] and 3 * n > self._capacity
        )
        while lengths:
            longest = lengths[-1]
            n_candidates = bisect_right(lengths, self._capacity - longest)
            if n_candidates == len(lengths) and remaining[longest] == 1:
                n_candidates -= 1
            selected_lengths = (
                [longest, lengths[n_candidates - 1]] if n_candidates else [longest]
            )
            run = self._open(
                min(remaining[n] // selected_lengths.count(n) for n in selected_lengths)
            )
            for length in selected_lengths:
                run = self._put(run, length, 1)
                if not remaining[length]:
                    lengths.pop(bisect_left(lengths, length))
            insort(self._runs, run)

    def fit_small(self) -> None:
        """Place the remaining pieces using best-fit decreasing."""
        for length in sorted(self._left, reverse=True):
            while remaining := self._left[length]:
                best_fit_index = bisect_left(self._runs, (length,))
                if best_fit_index < len(self._runs):
                    run = self._runs.pop(best_fit_index)
                else:
                    run = self._open(max(1, remaining // (self._capacity // length)))
                per_sequence = min(run.gap // length, remaining)
                n_used = min(run.count, remaining // per_sequence)
                insort(
                    self._runs,
                    self._put(run._replace(count=n_used), length, per_sequence),
                )
                if n_used < run.count:
                    insort(
                        self._runs,
                        _SequenceRun(run.gap, run.first + n_used, run.count - n_used),
                    )


def plan_sequences(counts: Mapping[int, int], capacity: int) -> list[Placement]:
    """Build a packing plan from the number of pieces of each length.

    Each length adds only a few runs, and filling a run at least halves its free space, so the
    number of placements is O(capacity * log(capacity)).
    """
    if not all(length is not None and 1 <= length <= capacity for length in counts):
        raise ValueError(f"every piece must have a length from 1 to {capacity}")
    plan = _PackingPlan(counts, capacity)
    plan.match_large()
    plan.fit_small()
    return plan.placements


def chunk_documents(
    docs: DataFrame, capacity: int, end_id: int, tokenizer: str | None = None
) -> DataFrame:
    """Tokenize each text, append `end_id`, and split it into pieces of at most `capacity` tokens.

    Returns `doc_id`, `piece` (zero-based), `start` (token offset in the document), `length` and
    `ids`, packed as little-endian unsigned 32-bit integers. A null or empty text yields one piece
    containing only `end_id`. Duplicate rows and rows with a null id are processed like any other.
    """
    tokenizer_definition = read_tokenizer(tokenizer)
    bytes_per_token = ID_TYPE.itemsize
    end_token = end_id.to_bytes(bytes_per_token, "little")
    piece_bytes = capacity * bytes_per_token

    def tokenize_and_chunk(batches: Batches) -> Batches:
        encoder = WordEncoder(tokenizer_definition)
        for batch in split_batches_by_size(batches, "text", TEXT_BYTES_PER_BATCH):
            encoded = (
                ids + end_token for ids in encoder.encode(batch["text"]).to_pylist()
            )
            pieces = [
                [ids[i : i + piece_bytes] for i in range(0, len(ids), piece_bytes)]
                for ids in encoded
            ]
            yield pa.record_batch({"doc_id": batch["doc_id"], "pieces": pieces})

    texts = docs.select("doc_id", F.col("text").cast("binary")).toDF("doc_id", "text")
    return (
        texts.mapInArrow(
            tokenize_and_chunk, f"doc_id {texts.dtypes[0][1]}, pieces array<binary>"
        )
        .select("doc_id", F.posexplode("pieces").alias("piece", "ids"))
        .select(
            "doc_id",
            "piece",
            (F.col("piece").cast("bigint") * capacity).alias("start"),
            (F.octet_length("ids") / bytes_per_token).cast("bigint").alias("length"),
            "ids",
        )
    )


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece a `sequence_id` and an `offset` within it, both contiguous from 0.

    Accepts any rows with a `length` from 1 to `capacity`; null or out-of-range lengths raise an
    error. Pieces of equal length are ordered by a hash of their columns, so placement is
    deterministic. Duplicate rows are placed separately, and empty input returns no rows.
    """
    length = F.col("length").cast("bigint")
    valid_length = F.when(length.between(1, capacity), length).alias("length")
    numbered, counts = number_rows(
        checkpoint_and_free_shuffles(nest_columns(pieces, valid_length)),
        within=["length"],
    )
    placements = plan_sequences(dict(counts.collect()), capacity)
    schema = pa.schema(dict.fromkeys(Placement._fields, pa.int64()))
    plan = pa.Table.from_pylist(
        [placement._asdict() for placement in placements], schema
    )

    relative_index = F.col("number") - F.col("first_piece")
    joined = numbered.join(
        F.broadcast(pieces.sparkSession.createDataFrame(plan)), "length"
    )
    return unnest_columns(
        joined.filter((relative_index >= 0) & (relative_index < F.col("count"))),
        sequence_id=F.col("first_sequence")
        + F.call_function("div", relative_index, "each"),
        offset=F.col("first_offset") + relative_index % F.col("each") * F.col("length"),
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Build each sequence's packed `ids`, with the `offsets` and `doc_ids` of its pieces."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    return (
        packed.groupBy("sequence_id")
        .agg(pieces)
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x)
            ).alias("ids"),
            F.col("pieces.offset").alias("offsets"),
            F.col("pieces.doc_id").alias("doc_ids"),
        )
    )
