"""Tests for timestamp parsing."""

import random
from datetime import UTC, date, datetime, timedelta, timezone

from framewell.functions.instants import utc_day, with_parsed_time
from tests.compare import collect_rows


def parse_timestamps(spark, texts, column="time.instant"):
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    return dict(collect_rows(with_parsed_time(df, "text", "time"), "text", column))


def make_utc_datetime(*parts):
    return datetime(*parts, tzinfo=UTC)


def test_parses_all_camera_timestamp_formats(spark):
    expected = {
        "2026-03-05": make_utc_datetime(2026, 3, 5),
        "20260305": make_utc_datetime(2026, 3, 5),
        "2026-03-05 09:41": make_utc_datetime(2026, 3, 5, 9, 41),
        "20260305T094117": make_utc_datetime(2026, 3, 5, 9, 41, 17),
        "2026-03-05T09:41:17,5Z": make_utc_datetime(2026, 3, 5, 9, 41, 17, 500000),
        "2026-03-05T09:41:17.999999999": make_utc_datetime(
            2026, 3, 5, 9, 41, 17, 999999
        ),
        "2026-03-05T09:41+02": make_utc_datetime(2026, 3, 5, 7, 41),
        "2026-03-05T0941-0030": make_utc_datetime(2026, 3, 5, 10, 11),
        "2026-03-05T23:59+23:59": make_utc_datetime(2026, 3, 5),
        "2028-02-29": make_utc_datetime(2028, 2, 29),
    }
    assert parse_timestamps(spark, expected) == expected


def test_invalid_or_unsupported_timestamps_parse_to_null(spark):
    texts = [
        None,
        "",
        "2026",
        "2026-3-5",
        "09:41:17",
        "2026-W10-4",
        "2026-02-29",
        "2026-03-05T24:00",
        "2026-03-05T09:41:60",
        "2026-03-05T09:41+24:00",
        "2026-03-05T09:41:17 Europe/Paris",
        "2026-03-05\n",
        "２０２６-03-05",
        "2026/03/05",
        "0001-01-01T00:00+01",
    ]
    assert parse_timestamps(spark, texts) == dict.fromkeys(texts)


def test_isoformat_round_trips_with_any_utc_offset(spark):
    rng = random.Random(0)
    timestamps = [
        (
            make_utc_datetime(1500, 1, 1) + timedelta(days=rng.uniform(0, 300_000))
        ).astimezone(timezone(timedelta(minutes=rng.randint(-1439, 1439))))
        for _ in range(2000)
    ]
    expected = {timestamp.isoformat(): timestamp for timestamp in timestamps}
    assert parse_timestamps(spark, expected) == expected


def test_utc_day_ignores_session_timezone(spark, set_conf):
    set_conf("spark.sql.session.timeZone", "Pacific/Auckland")
    expected = {
        "2026-03-05T22:30:00-05:00": date(2026, 3, 6),
        "2026-03-05T23:59:59.999999": date(2026, 3, 5),
        "1969-12-31T23:59:59.999999Z": date(1969, 12, 31),
    }
    assert parse_timestamps(spark, expected, utc_day("time.instant")) == expected
