"""Tests that decoding uses bounded memory per task. All files, valid or corrupt, are synthetic."""

import tracemalloc

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from framewell.analytics.clips import find_recent_near_misses
from framewell.analytics.quality import summarize_faults
from framewell.jobs import load
from framewell.operators import decode
from framewell.schema import FILE_CONTENTS, RAW_OBJECTS
from framewell.sources.raw_area import TableArea
from tests.builders import (
    NOON,
    field,
    add_length_prefix,
    packet,
    make_raw_object,
    table,
)
from tests.compare import collect_rows
from tests.faults import SimulatedCrash, stop

NUM_FILES = 2_000
PADDED_PACKET = packet(extra=field(200, bytes(255)) * 40)
MAX_PEAK_MEMORY_BYTES = 8 * 2**20
LONG_FILE_PACKETS = 1_200


@pytest.fixture
def guard_decoder(monkeypatch):
    """Return a function that patches the decoder to fail if `size_fn(batch)` exceeds the limit."""
    decode_batch = decode._decode_batch

    def install_guard(size_fn):
        def guarded_decode(batch, extra_columns):
            if size_fn(batch) > MAX_PEAK_MEMORY_BYTES:
                raise MemoryError(f"the decoder holds {size_fn(batch)} bytes")
            return decode_batch(batch, extra_columns)

        monkeypatch.setattr(decode, "_decode_batch", guarded_decode)

    return install_guard


@pytest.fixture
def guard_allocations(monkeypatch):
    """Fail a task if decoder allocations, excluding the input batch, exceed the memory limit."""
    decode_batch = decode._decode_batch

    def guarded_decode(batch, extra_columns):
        arrow_baseline = pa.total_allocated_bytes()
        tracemalloc.start()
        try:
            for packets in decode_batch(batch, extra_columns):
                _, peak = tracemalloc.get_traced_memory()
                allocated_bytes = peak + pa.total_allocated_bytes() - arrow_baseline
                if allocated_bytes > MAX_PEAK_MEMORY_BYTES:
                    raise MemoryError(f"the decoder allocated {allocated_bytes} bytes")
                yield packets
        finally:
            tracemalloc.stop()

    monkeypatch.setattr(decode, "_decode_batch", guarded_decode)


def make_uploads_df(spark, tier="hits", content=PADDED_PACKET):
    """Put 20 MB of files in one partition, with enough empty partitions to avoid a repartition."""
    num_partitions = spark.sparkContext.defaultParallelism
    ids_df = spark.range(
        NUM_FILES * num_partitions, numPartitions=num_partitions
    ).filter(F.col("id") < NUM_FILES)
    return ids_df.select(
        F.format_string(f"raw/yard/{tier}/%04d.klv", "id").alias("key"),
        F.lit(len(content)).cast("long").alias("size_bytes"),
        F.lit(NOON).alias("modified_at"),
        F.lit(content).alias("content"),
    )


def test_resumed_sync_uses_small_arrow_batches(spark, tmp_path, ledger, guard_decoder):
    guard_decoder(lambda batch: batch.get_total_buffer_size())
    area = TableArea(make_uploads_df(spark))
    with pytest.raises(SimulatedCrash):
        load.sync(spark, tmp_path, area=area, after_data=stop)
    load.sync(spark, tmp_path, area=area)
    assert ledger.entries().count() == NUM_FILES


def test_fault_summary_decodes_large_batch_in_chunks(spark, set_conf, guard_decoder):
    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    set_conf(conf_key, "64m")
    guard_decoder(lambda batch: batch.nbytes)
    summary = summarize_faults(make_uploads_df(spark, content=PADDED_PACKET + b"\x00"))
    assert collect_rows(summary, "fault", "files", "good_packets") == [
        ("cut_header", NUM_FILES, NUM_FILES)
    ]
    assert spark.conf.get(conf_key) == "64m"


def test_sync_in_small_batches_loads_all_near_misses(
    spark, tmp_path, catalog, guard_decoder
):
    guard_decoder(lambda batch: batch.get_total_buffer_size())
    prefix, _, suffix = packet(
        clip_id="####", extra=field(200, bytes(255)) * 40
    ).partition(b"####")
    stem = F.substring("key", -8, 4).cast("binary")
    content = F.concat(F.lit(prefix), stem, F.lit(suffix))
    area = TableArea(
        make_uploads_df(spark, "near_misses").withColumn("content", content)
    )
    load.sync(spark, tmp_path, area=area)
    assert find_recent_near_misses(catalog.read(), now=NOON).count() == NUM_FILES


def test_fault_summary_does_not_copy_large_files(spark, guard_allocations):
    contents = {
        "raw/yard/hits/cut.klv": PADDED_PACKET * LONG_FILE_PACKETS + b"\x00",
        "raw/yard/hits/zeroed.klv": packet() + bytes(2 * 2**20),
    }
    summary = summarize_faults(
        spark.createDataFrame(list(contents.items()), FILE_CONTENTS)
    )
    expected = [("cut_header", 1, LONG_FILE_PACKETS), ("missing_field", 1, 1)]
    assert sorted(collect_rows(summary, "fault", "files", "good_packets")) == expected


@pytest.mark.parametrize("files_per_batch", [1, 100])
def test_split_packets_handles_truncated_files(spark, set_conf, files_per_batch):
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", files_per_batch)
    expected = {
        b"\x07": [(0, "cut_header")],
        None: [(None, "unavailable")],
        b"": [(None, None)],
        add_length_prefix(b""): [(0, None)],
        b"\x00\x07": [(0, "cut_payload")],
        add_length_prefix(b"\x04"): [(0, "bad_field")],
        packet() + add_length_prefix(field(1, 3)[:-1]): [(0, None), (1, "bad_field")],
        packet() + b"\x07": [(0, None), (1, "cut_header")],
    }
    files_df = spark.createDataFrame(
        list(enumerate(expected)), "key long, content binary"
    )
    packets_df = decode.split_packets(files_df.coalesce(1), with_layout=True)
    expected_rows = [
        (key, *row)
        for key, file_rows in enumerate(expected.values())
        for row in file_rows
    ]
    assert (
        collect_rows(
            packets_df.orderBy("key", "packet_index"), "key", "packet_index", "error"
        )
        == expected_rows
    )


def test_sync_fully_loads_large_near_miss_file_without_copying(
    spark, tmp_path, catalog, ledger, guard_allocations
):
    key = "raw/yard/near_misses/c1.klv"
    objects = [
        make_raw_object(key, PADDED_PACKET * LONG_FILE_PACKETS),
        make_raw_object("raw/yard/near_misses/archived.klv", None),
    ]
    load.sync(spark, tmp_path, area=TableArea(table(spark, objects, RAW_OBJECTS)))
    clips_df = find_recent_near_misses(catalog.read(), now=NOON)
    assert collect_rows(clips_df, "clip_id", "detections") == [
        ("c1", LONG_FILE_PACKETS)
    ]
    assert collect_rows(ledger.entries(), "key") == [(key,)]
