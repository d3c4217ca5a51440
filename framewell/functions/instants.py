"""Timestamp parsing and UTC arithmetic, independent of the session time zone.

A timestamp string is an ISO 8601 calendar date, alone or followed by a time and an optional UTC
offset. Strings are parsed with a regex because Spark's cast accepts time-only values (`14:22:07`
gets today's date) and rejects formats that cameras emit (`20260703T142207`, decimal commas).
"""

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from framewell.functions.evaluation import with_pushdown_barrier

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

# Output format for timestamp strings written by this library.
ISO_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx"

_DATE_PATTERN = r"(?<year>(?!0000)\d{4})(?<dash>-?)(?<month>\d\d)\k<dash>(?<day>\d\d)"
_TIME_PATTERN = (
    r"(?<hour>[01]\d|2[0-3])(?<colon>:?)(?<minute>[0-5]\d)"
    r"(?:\k<colon>(?<second>[0-5]\d)(?:[.,](?<fraction>\d{1,6})\d*)?)?"
)
_TIMEZONE_PATTERN = (
    r"(?<utc>Z)|(?<zoneHour>[+-](?:[01]\d|2[0-3]))(?::?(?<zoneMinute>[0-5]\d))?"
)

# The last alternative is a catch-all that leaves all capture groups empty.
_TIMESTAMP_PATTERN = (
    rf"(?s)\A(?:{_DATE_PATTERN}(?:[T ]{_TIME_PATTERN}(?:{_TIMEZONE_PATTERN})?)?\z|.*)"
)
_PARTS_REPLACEMENT = "${year}-${month}-${day}/${hour}${minute}${second}${fraction}/${utc}${zoneHour}${zoneMinute}"

# Parse the date, time and offset parts one column at a time so that each is computed only once.
# Only trailing fields of a time or offset can be omitted, so right-padding with zeros fills them:
# `_clock` has the digits hhmmssffffff, and `_zone` has a sign and the digits hhmm.
_PARSE_STEP_EXPRS = {
    "_date": "try_cast(_parts[0] AS DATE)",
    "_clock": "bigint(rpad(_parts[1], 12, '0'))",
    "_zone": "CASE _parts[2] WHEN '' THEN NULL WHEN 'Z' THEN 0 ELSE int(rpad(_parts[2], 5, 0)) END",
    "_offset": "_zone DIV 100 * 60 + _zone % 100",
    "_instant": f"""timestamp_micros(
        unix_date(_date) * {MICROS_PER_DAY}
        + _clock DIV 10000000000 * {MICROS_PER_HOUR}
        + (_clock DIV 100000000 % 100 - coalesce(_offset, 0)) * {MICROS_PER_MINUTE}
        + _clock % 100000000
    )""",
}
_PARSED_STRUCT_EXPR = """named_struct(
    'instant', CASE WHEN _instant >= TIMESTAMP '0001-01-01 00:00:00Z'
                     AND _instant <= TIMESTAMP '9999-12-31 23:59:59.999999Z' THEN _instant END,
    'written_date', _date,
    'offset_minutes', _offset
)"""


def as_utc(timestamp: datetime) -> datetime:
    """Convert a datetime to UTC, treating naive values as already in UTC."""
    return (
        timestamp.astimezone(UTC) if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
    )


def resolve_now(timestamp: datetime | None) -> datetime:
    """Return the given timestamp in UTC, defaulting to the current time."""
    return datetime.now(UTC) if timestamp is None else as_utc(timestamp)


def resolve_today(day: date | None) -> date:
    """Return the given date, defaulting to the current UTC date."""
    return datetime.now(UTC).date() if day is None else day


def duration_to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def time_bucket(micros: Column, width: int) -> Column:
    """Return the bucket index of an epoch time, for buckets of `width` microseconds.

    Uses integer floor division, so the result is exact and also correct before 1970.
    """
    return F.call_function("div", micros - F.pmod(micros, F.lit(width)), F.lit(width))


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        time_bucket(F.unix_micros(timestamp), MICROS_PER_DAY).cast("int")
    )


def utc_hour(timestamp: Column | str) -> Column:
    """Return the UTC hour of a timestamp, from 0 to 23."""
    return F.pmod(
        time_bucket(F.unix_micros(timestamp), MICROS_PER_HOUR), F.lit(24)
    ).cast("int")


def truncate_to_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return F.timestamp_micros(
        time_bucket(F.unix_micros(timestamp), MICROS_PER_HOUR) * MICROS_PER_HOUR
    )


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the signed number of microseconds from `start` to `end`."""
    return F.unix_micros(end) - F.unix_micros(start)


def with_parsed_time(
    df: DataFrame, input_col: Column | str, output_col: str
) -> DataFrame:
    """Parse the timestamp strings in `input_col` into the struct column `output_col`.

    Its fields are `instant` (null for missing or invalid input), `written_date` (the date before
    UTC conversion) and `offset_minutes` (null if there is no offset, in which case UTC is assumed).
    Precision is truncated to microseconds. Timestamps outside the years 1 to 9999 are invalid.
    """
    df = df.withColumn(
        "_parts",
        F.split(
            F.regexp_replace(input_col, _TIMESTAMP_PATTERN, _PARTS_REPLACEMENT), "/"
        ),
    )
    for col_name, expr in _PARSE_STEP_EXPRS.items():
        df = df.selectExpr("*", f"{expr} AS {col_name}")
    return df.withColumn(
        output_col, with_pushdown_barrier(F.expr(_PARSED_STRUCT_EXPR))
    ).drop("_parts", *_PARSE_STEP_EXPRS)
