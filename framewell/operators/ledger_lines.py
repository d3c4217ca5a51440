"""Parses ledger files, classifying each line as an entry, blank or corrupt.

An entry is a line that is exactly one valid JSON object whose `key` member is a string. A blank
line contains only spaces and tabs. Any other line is corrupt and marks no key as processed. This
includes lines that exceed the JSON parser's safety limits: a number of over 1,000 digits, or about
1,000 levels of nesting.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from framewell.functions.evaluation import with_pushdown_barrier
from framewell.functions.instants import with_parsed_time

# Fast path: nearly every line is in the load job's format and can be parsed by splitting on quotes.
_PLAIN_STRING_PATTERN = r'"[^"\\\p{Cntrl}]*"'
_PLAIN_ENTRY_PATTERN = rf'\A\{{"key": ?{_PLAIN_STRING_PATTERN}, ?"processed_at": ?{_PLAIN_STRING_PATTERN}\}}\z'

# Variants preserve a member's JSON type, whereas a string column would coerce `7` to "7".
_OBJECTS_SCHEMA = (
    "array<struct<key: variant, processed_at: variant, line_hash: bigint>>"
)
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Spark's JSON parser ignores trailing content after the first value. To detect it, wrap the line in
# an array and append the line's own hash as a sentinel. The sentinel is the second element only if
# the line is exactly one JSON value.
_WRAPPED_LINE_SQL = """concat('[', line, ',{"line_hash":', xxhash64(line), '}]')"""
_STRING_MEMBER_SQL = """
    CASE WHEN objects IS NULL THEN split_part(line, '"', {part})
         WHEN get(objects, 1).line_hash = xxhash64(line)
          AND schema_of_variant(get(objects, 0).{name}) = 'STRING'
         THEN CAST(get(objects, 0).{name} AS STRING) END
"""


def split_lines(files: DataFrame) -> DataFrame:
    """Explode each file's `body` into rows of `file_key`, `line_no` (1-based) and `line`."""
    lines = files.select(
        "file_key", F.posexplode(F.split("body", r"\r?\n")).alias("index", "line")
    )
    return lines.select("file_key", (F.col("index") + 1).alias("line_no"), "line")


def parse_lines(lines: DataFrame) -> DataFrame:
    """Drop blank lines and add `key` and `time_text`. The key is null for a corrupt line."""
    parsed = F.coalesce(
        F.from_json(F.expr(_WRAPPED_LINE_SQL), _OBJECTS_SCHEMA, _STRICT_JSON_OPTIONS),
        F.array(),
    )
    return (
        lines.filter(r"line RLIKE '[^ \t]'")
        .withColumn(
            "objects",
            with_pushdown_barrier(
                F.when(~F.col("line").rlike(_PLAIN_ENTRY_PATTERN), parsed)
            ),
        )
        .selectExpr(
            "*",
            f"{_STRING_MEMBER_SQL.format(name='key', part=4)} AS key",
            f"{_STRING_MEMBER_SQL.format(name='processed_at', part=8)} AS time_text",
        )
    )


def parse_timestamps(parsed_lines: DataFrame) -> DataFrame:
    """Return `key` and `processed_at`, parsed from `time_text`. Invalid timestamps become null."""
    timestamped = with_parsed_time(
        parsed_lines.select("key", "time_text"), "time_text", "time"
    )
    return timestamped.selectExpr("key", "time.instant AS processed_at")


def entries(lines: DataFrame) -> DataFrame:
    """Return `key` and `processed_at` of each entry."""
    return parse_timestamps(parse_lines(lines).filter("key IS NOT NULL"))


def filter_corrupt_lines(lines: DataFrame) -> DataFrame:
    """Return only the corrupt lines, with their columns unchanged."""
    return parse_lines(lines).filter("key IS NULL").select(*lines.columns)


def count_entries_per_key(ledger_entries: DataFrame) -> DataFrame:
    """Count each key's entries as `marks`, with the earliest and latest non-null `processed_at`."""
    return ledger_entries.groupBy("key").agg(
        F.count("*").alias("marks"),
        F.min("processed_at").alias("first_processed_at"),
        F.max("processed_at").alias("last_processed_at"),
    )
