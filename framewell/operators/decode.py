"""Decodes a DataFrame of clip files into a DataFrame of packets.

Each packet's offset depends on the previous packet, so Spark distributes whole files across tasks
and each task scans their bytes. Only that parsing is done in NumPy, vectorized over many packets.
The decoded values are validated by Spark expressions in `framewell.operators.validate`.
"""

from collections.abc import Iterator
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from framewell.functions.numbers import round_half_even
from framewell.operators.batches import split_batches_by_size
from framewell.schema import MEASUREMENT_COLUMNS, STORED_DECIMALS
from framewell.session import limit_python_batches
from framewell.wire import INTEGER_FIELDS, NUMBER_BYTES, TAGS, TEXT_FIELDS

UNAVAILABLE = "unavailable"

# A task scans this many bytes at a time without copying, and holds parse state for this many packets.
_BYTES_PER_BATCH = 4 * 2**20
_PACKETS_PER_BATCH = 16_384
_ERRORS = [None, "cut_header", "cut_payload", "bad_field"]
_IS_TEXT = np.isin(np.arange(256), [TAGS[name] for name in TEXT_FIELDS])
_IS_NUMBER = np.isin(np.arange(256), list(TAGS.values())) & ~_IS_TEXT
_LAYOUT = pa.list_(pa.struct([("tag", pa.int32()), ("size", pa.int32())]))


def _field_type(name: str) -> pa.DataType:
    if name in TEXT_FIELDS:
        return pa.string()
    return pa.int64() if name in INTEGER_FIELDS else pa.float32()


def _get_file_buffer(content: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the files' contiguous Arrow buffer and their boundary offsets."""
    content = content.cast(pa.large_binary())
    _, offsets, values = content.buffers()
    bounds = np.frombuffer(offsets, np.int64, content.offset + len(content) + 1)[
        content.offset :
    ]
    return np.frombuffer(values, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def _read_next_bytes(data: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Read the byte after each position, or zero if it is past the end of the buffer."""
    return np.where(positions + 1 < len(data), data.take(positions + 1, mode="clip"), 0)


def _iter_packet_offsets(data: memoryview, file_bounds: list[int]) -> Iterator[int]:
    """Yield the start offset of each length-prefixed packet in the concatenated files."""
    for position, end in pairwise(file_bounds):
        last = end - 1
        while position < last:
            yield position
            position += 2 + (data[position] << 8 | data[position + 1])
        if position == last:
            yield position


def _extract_field_values(data: np.ndarray, field_offsets: np.ndarray) -> pa.Array:
    """Copy the value bytes of the fields at `field_offsets`, which must be in ascending order."""
    bounds = np.zeros(2 * len(field_offsets) + 1, np.int64)
    bounds[1::2] = field_offsets + 2
    bounds[2::2] = field_offsets + 2 + data[field_offsets + 1]
    buffers = [None, pa.py_buffer(bounds), pa.py_buffer(data)]
    gaps_and_values = pa.Array.from_buffers(
        pa.large_binary(), 2 * len(field_offsets), buffers
    )
    return gaps_and_values.take(np.arange(1, 2 * len(field_offsets), 2))


def _is_not_utf8(values: pa.Array) -> np.ndarray:
    is_ascii = pc.string_is_ascii(values.view(pa.large_string()))
    non_ascii = values.filter(pc.invert(is_ascii)).unique().to_pylist()
    invalid = [
        value for value in non_ascii if value.decode(errors="ignore").encode() != value
    ]
    if not invalid:
        return np.zeros(len(values), bool)
    return pc.is_in(values, pa.array(invalid, values.type)).to_numpy(
        zero_copy_only=False
    )


def _scan_fields(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Scan payloads one field at a time, vectorized across packets.

    Returns the offset of each known tag's last field per packet (-1 if absent), the offsets
    of all fields, and a mask of the packets that contain a malformed field.
    """
    last_offsets = np.full((max(TAGS.values()) + 1, len(starts)), -1)
    has_bad_field = np.zeros(len(starts), bool)
    field_offsets = [starts[:0]]
    packet_idx = np.flatnonzero(starts < ends)
    position = starts[packet_idx]
    while len(packet_idx):
        tag = data[position]
        size = _read_next_bytes(data, position)
        next_position = position + 2 + size
        is_malformed = (next_position > ends[packet_idx]) | (
            _IS_NUMBER[tag] & (size != NUMBER_BYTES)
        )
        is_text = _IS_TEXT[tag] & ~is_malformed
        is_malformed[is_text] = _is_not_utf8(
            _extract_field_values(data, position[is_text])
        )
        has_bad_field[packet_idx[is_malformed]] = True
        is_known = _IS_TEXT[tag] | _IS_NUMBER[tag]
        last_offsets[tag[is_known], packet_idx[is_known]] = position[is_known]
        field_offsets.append(position)
        has_more = ~is_malformed & (next_position < ends[packet_idx])
        packet_idx = packet_idx[has_more]
        position = next_position[has_more]
    last_offsets[:, has_bad_field] = -1
    return last_offsets, np.concatenate(field_offsets), has_bad_field


def _decode_field_column(
    data: np.ndarray, name: str, positions: np.ndarray
) -> pa.Array:
    present = positions >= 0
    if name in TEXT_FIELDS:
        values = _extract_field_values(data, positions[present]).cast(pa.string())
    else:
        wire_type, output_type = (
            (">u4", np.int64) if name in INTEGER_FIELDS else (">f4", np.float32)
        )
        numeric_view = np.ndarray(
            max(len(data) - NUMBER_BYTES + 1, 0), wire_type, data, strides=1
        )
        values = pa.array(numeric_view[positions[present] + 2].astype(output_type))
    return (
        values
        if present.all()
        else values.take(pa.array(present.cumsum() - 1, mask=~present))
    )


def _build_layout_column(
    data: np.ndarray, starts: np.ndarray, field_offsets: np.ndarray
) -> pa.Array:
    field_offsets = np.sort(field_offsets)
    tags = data[field_offsets].astype(np.int32)
    sizes = _read_next_bytes(data, field_offsets).astype(np.int32)
    bounds = np.append(field_offsets.searchsorted(starts), len(field_offsets))
    return pa.ListArray.from_arrays(
        bounds, pa.StructArray.from_arrays([tags, sizes], names=["tag", "size"])
    )


def _decode_batch(files: pa.RecordBatch, added: pa.Schema) -> Iterator[pa.RecordBatch]:
    content = files["content"]
    passthrough = files.drop_columns("content")

    def build_batch(
        file_idx: np.ndarray, columns: dict[str, pa.Array]
    ) -> pa.RecordBatch:
        decoded = [
            columns.get(field.name, pa.nulls(len(file_idx), field.type))
            for field in added
        ]
        names = passthrough.schema.names + added.names
        return pa.record_batch(passthrough.take(file_idx).columns + decoded, names)

    data, file_bounds = _get_file_buffer(content)
    packet_offsets = _iter_packet_offsets(memoryview(data), file_bounds.tolist())
    packets_seen = np.zeros(len(files), np.int64)
    first_error_offset = np.full(len(files), len(data))

    empty_file_idx = np.flatnonzero(np.diff(file_bounds) == 0)
    file_errors = pc.if_else(
        content.take(empty_file_idx).is_null(),
        UNAVAILABLE,
        pa.scalar(None, pa.string()),
    )
    yield build_batch(empty_file_idx, {"error": file_errors})

    while len(
        starts := np.fromiter(islice(packet_offsets, _PACKETS_PER_BATCH), np.int64)
    ):
        file_idx = file_bounds.searchsorted(starts, side="right") - 1
        ends = (
            starts
            + 2
            + (data[starts].astype(np.int64) << 8 | _read_next_bytes(data, starts))
        )
        header_truncated = starts + 2 > file_bounds[file_idx + 1]
        payload_truncated = ends > file_bounds[file_idx + 1]
        last_offsets, field_offsets, has_bad_field = _scan_fields(
            data, starts + 2, np.where(payload_truncated, 0, ends)
        )
        error_code = np.select(
            [header_truncated, payload_truncated, has_bad_field], [1, 2, 3]
        )
        np.minimum.at(
            first_error_offset, file_idx[error_code > 0], starts[error_code > 0]
        )

        columns = {
            name: _decode_field_column(data, name, last_offsets[tag])
            for name, tag in TAGS.items()
        }
        packet_idx = (
            packets_seen[file_idx]
            + np.arange(len(starts))
            - file_idx.searchsorted(file_idx)
        )
        np.add.at(packets_seen, file_idx, 1)
        columns["packet_index"] = pa.array(packet_idx, pa.int32())
        columns["error"] = pa.array(_ERRORS).take(error_code)
        if "layout" in added.names:
            columns["layout"] = _build_layout_column(data, starts, field_offsets)
        yield build_batch(file_idx, columns).filter(
            starts <= first_error_offset[file_idx]
        )


def split_packets(files: DataFrame, *, with_layout: bool = False) -> DataFrame:
    """Explode each file's `content` into one row per packet, passing its other columns through.

    The new columns are `packet_index`, the eleven fields with their raw wire values (null if
    absent) and `error`. Unknown tags are skipped, and a repeated tag takes its last value. A
    malformed packet has null fields and a non-null `error`, and is the last row for its file.

    To keep every file in the output, a file without packets gets a row with a null `packet_index`;
    its `error` is `unavailable` if the content is null. `with_layout` adds `layout`, the tag and
    value size of every field in the packet.
    """
    packet_schema = pa.schema(
        [
            ("packet_index", pa.int32()),
            *((name, _field_type(name)) for name in TAGS),
            ("error", pa.string()),
            *([("layout", _LAYOUT)] if with_layout else []),
        ]
    )

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches, "content", _BYTES_PER_BATCH):
            yield from _decode_batch(batch, packet_schema)

    limit_python_batches(files.sparkSession, _BYTES_PER_BATCH)
    passthrough_schema = files.drop("content").schema
    return files.mapInArrow(
        decode, StructType([*passthrough_schema, *from_arrow_schema(packet_schema)])
    )


def decode_packets(files: DataFrame) -> DataFrame:
    """Decode packets for inspection, rounding floats the same way as the load job.

    Packets with missing fields are kept, and timestamp strings are not validated. See
    `split_packets` for the columns.
    """
    return (
        split_packets(files)
        .where(F.col("packet_index").isNotNull())
        .withColumns(
            {
                name: round_half_even(name, STORED_DECIMALS)
                for name in MEASUREMENT_COLUMNS
            }
        )
    )
