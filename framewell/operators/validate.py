"""Validate packets and feed records, and convert the valid ones to catalog rows."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from framewell.functions.instants import utc_day, with_parsed_time
from framewell.functions.numbers import round_half_even
from framewell.operators.decode import split_packets
from framewell.schema import (
    CLIP_KEY,
    CORNER_COLUMNS,
    MAX_FRAME_ID,
    MEASUREMENT_COLUMNS,
    STORED_DECIMALS,
)
from framewell.wire import (
    INTEGER_FIELDS,
    MAX_INTEGER,
    MAX_TEXT_BYTES,
    TAGS,
    TEXT_FIELDS,
)


def _any_column_sql(columns: Iterable[str], condition_template: str) -> str:
    return " OR ".join(f"({condition_template.format(name)})" for name in columns)


# Reasons a complete record cannot be stored in the catalog.
_STORAGE_FAULT_SQL = f"""
    CASE WHEN time.instant IS NULL THEN 'bad_time'
         WHEN frame_id > {MAX_FRAME_ID} THEN 'frame_range' END
"""

_PACKET_FAULT_SQL = f"""
    CASE WHEN error IS NOT NULL OR packet_index IS NULL THEN error
         WHEN {_any_column_sql(TAGS, "{0} IS NULL")} THEN 'missing_field'
         ELSE {_STORAGE_FAULT_SQL} END
"""

_FIRST_FILE_FAULT_SQL = """
    min(CASE WHEN fault IS NOT NULL THEN struct(faulty_packet, fault) END) OVER (PARTITION BY key)
"""

# Reasons a feed record cannot be encoded as a packet.
_REQUIRED_FIELDS = (*TEXT_FIELDS, *INTEGER_FIELDS, "tier", "confidence", "bbox")
_FLOAT_OVERFLOW_SQL = "abs({0}) < double('inf') AND abs(float({0})) = float('inf')"
_ENCODING_FAULT_SQL = f"""
    CASE WHEN {_any_column_sql(_REQUIRED_FIELDS, "{0} IS NULL")} THEN 'missing_field'
         WHEN {_any_column_sql(CORNER_COLUMNS, "{0} IS NULL")} THEN 'short_box'
         WHEN {_any_column_sql(INTEGER_FIELDS, f"{{0}} < 0 OR {{0}} > {MAX_INTEGER}")} THEN 'id_range'
         WHEN {_any_column_sql(TEXT_FIELDS, f"octet_length({{0}}) > {MAX_TEXT_BYTES}")} THEN 'oversize_text'
         WHEN {_any_column_sql(MEASUREMENT_COLUMNS, _FLOAT_OVERFLOW_SQL)} THEN 'float_range' END
"""


def catalog_columns() -> list[Column | str]:
    """Return the 13 catalog columns to select from a validated packet or feed record."""
    return [
        *CLIP_KEY,
        F.expr("try_cast(frame_id AS INT) AS frame_id"),
        F.expr("time.instant AS timestamp"),
        "track_id",
        "class_name",
        *(
            round_half_even(name, STORED_DECIMALS).cast("float").alias(name)
            for name in MEASUREMENT_COLUMNS
        ),
        utc_day("time.instant").alias("date"),
    ]


def validate_packets(files_df: DataFrame, *, with_layout: bool = False) -> DataFrame:
    """Decode files with `split_packets` and add each packet's parsed `time` and `fault`.

    `fault` is the first failed check among `cut_header`, `cut_payload`, `bad_field`,
    `missing_field`, `bad_time` and `frame_range`, or `unavailable` if the content is null.
    """
    packets_df = with_parsed_time(
        split_packets(files_df, with_layout=with_layout), "timestamp", "time"
    )
    return packets_df.withColumn("fault", F.expr(_PACKET_FAULT_SQL)).drop("error")


def count_packets(packets_df: DataFrame, *group_cols: str) -> DataFrame:
    """Count validated packets by file and `group_cols`, adding the file-level validation result.

    `fault` and `faulty_packet` are the fault and index of the file's first invalid packet. Both are
    null for a valid file, whose rows are unique on `key` and `group_cols`.
    """
    return (
        packets_df.groupBy("key", *group_cols, "fault")
        .agg(
            F.count("packet_index").alias("packets"),
            F.min("packet_index").alias("faulty_packet"),
        )
        .withColumn("first", F.expr(_FIRST_FILE_FAULT_SQL))
        .select("key", *group_cols, "packets", "first.*")
    )


def judge_files(files_df: DataFrame) -> DataFrame:
    """Return each file's first `fault`, if any, and the number of `good_packets` before it."""
    counts_df = count_packets(validate_packets(files_df.select("key", "content")))
    return (
        counts_df.groupBy("key", "fault", "faulty_packet")
        .agg(F.sum("packets").alias("packets"))
        .select(
            "key", "fault", F.coalesce("faulty_packet", "packets").alias("good_packets")
        )
    )


def validate_encodable(feed_df: DataFrame) -> DataFrame:
    """Add the four corner columns, and a `reason` for records that cannot be encoded as packets."""
    corners = {name: F.get("bbox", index) for index, name in enumerate(CORNER_COLUMNS)}
    return feed_df.withColumns(corners).withColumn(
        "reason", F.expr(_ENCODING_FAULT_SQL)
    )


def validate_loadable(feed_df: DataFrame) -> DataFrame:
    """Apply `validate_encodable`, then parse `time` and flag records the catalog cannot store."""
    parsed_df = with_parsed_time(validate_encodable(feed_df), "timestamp", "time")
    return parsed_df.withColumn(
        "reason", F.coalesce("reason", F.expr(_STORAGE_FAULT_SQL))
    )


def normalize_feed(feed_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the feed into catalog rows with a leading `feed_id` and rejects with a `reason`."""
    validated_df = validate_loadable(feed_df)
    is_valid = F.col("reason").isNull()
    return (
        validated_df.filter(is_valid).select("feed_id", *catalog_columns()),
        validated_df.filter(~is_valid).select(*feed_df.columns, "reason"),
    )
