"""Encodes feed records or catalog rows as clip files."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from framewell.functions.instants import ISO_FORMAT
from framewell.functions.keys import RAW_PREFIX, clip_key
from framewell.operators.validate import validate_encodable
from framewell.schema import CLIP_KEY, CORNER_COLUMNS, MEASUREMENT_COLUMNS
from framewell.session import configure
from framewell.wire import INTEGER_FIELDS, NUMBER_BYTES, TAGS, TEXT_FIELDS


def _to_big_endian(number: Column, num_bytes: int) -> Column:
    return F.unhex(F.lpad(F.hex(number), 2 * num_bytes, "0"))


def _float_array_to_bits(floats: pa.Array) -> pa.Array:
    values = floats.to_numpy(zero_copy_only=False)
    return pa.array(
        np.where(np.isnan(values), 0x7FC00000, values.view(np.uint32)), pa.int64()
    )


def _float_to_bits(value: Column) -> Column:
    """Return the bit pattern of the nearest 32-bit float. NaNs are canonicalized to 0x7FC00000."""
    return F.arrow_udf(_float_array_to_bits, "long")(value.cast("float"))


def _encode_field(name: str) -> Column:
    tag, value = TAGS[name], F.col(name)
    if name in TEXT_FIELDS:
        length_prefix = _to_big_endian(F.octet_length(value), 1)
        return F.concat(F.lit(bytes([tag])), length_prefix, value.cast("binary"))
    number = value if name in INTEGER_FIELDS else _float_to_bits(value)
    return F.concat(
        F.lit(bytes([tag, NUMBER_BYTES])), _to_big_endian(number, NUMBER_BYTES)
    )


def encode_clips(
    feed: DataFrame, prefix: str = RAW_PREFIX, order_by: Sequence[str] = ("feed_id",)
) -> tuple[DataFrame, DataFrame]:
    """Encode feed records, returning the clip files and the rejected records with a `reason`.

    Each file row has its clip's IDs, `key`, `packets` and `content`, with one packet per record
    sorted by `order_by`. Text is written unchanged; oversized values are rejected, never truncated.
    Each file is a single binary value, so Spark's limit of 2 GiB per value applies.
    """
    records = validate_encodable(feed)
    is_valid = F.col("reason").isNull()
    files = (
        records.filter(is_valid)
        .withColumn("payload", F.concat(*map(_encode_field, TAGS)))
        .withColumn(
            "packet", F.concat(_to_big_endian(F.length("payload"), 2), "payload")
        )
        .groupBy(*CLIP_KEY)
        .agg(
            F.count("*").alias("packets"),
            F.expr(
                f"listagg(packet) WITHIN GROUP (ORDER BY {', '.join(order_by)})"
            ).alias("content"),
        )
        .select(*CLIP_KEY, clip_key(prefix).alias("key"), "packets", "content")
    )
    return files, records.filter(~is_valid).select(*feed.columns, "reason")


def encode_detections(
    detections: DataFrame, prefix: str = RAW_PREFIX
) -> tuple[DataFrame, DataFrame]:
    """Encode catalog rows in frame order with `encode_clips`. Rows round-trip through a load."""
    configure(detections.sparkSession)
    records = detections.withColumns(
        {
            "timestamp": F.date_format("timestamp", ISO_FORMAT),
            "bbox": F.array(*CORNER_COLUMNS),
        }
    )
    order_by = ["frame_id", "timestamp", "track_id", "class_name", *MEASUREMENT_COLUMNS]
    return encode_clips(records, prefix, order_by)
