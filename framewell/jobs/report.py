"""Plain-text report of the clips in a catalog."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from framewell.analytics.clips import (
    days_before,
    filter_detections,
    sort_newest_first,
    summarize_clips,
)
from framewell.functions.keys import RAW_PREFIX
from framewell.functions.numbers import format_two_decimals
from framewell.schema import CLIP_KEY
from framewell.session import configure
from framewell.sources.catalog import open_catalog
from framewell.sources.location import Location
from framewell.sources.scratch import materialize

_FOOTER_FORMAT = "-- %d clip(s)"


def _pad_right(text: Column, width: int) -> Column:
    return F.rpad(text, F.greatest(F.length(text), F.lit(width)), " ")


def format_clip_lines(summaries: DataFrame) -> DataFrame:
    """Format each clip summary as one `line` that ends with the clip's video key."""
    configure(summaries.sparkSession)
    line = F.concat_ws(
        "  ",
        F.date_format("started_at", "yyyy-MM-dd HH:mm:ss 'UTC'"),
        _pad_right(F.col("tier"), 11),
        F.concat(F.lit("peak="), format_two_decimals("peak_confidence")),
        F.concat(F.lit("n="), _pad_right(F.col("detections").cast("string"), 4)),
        F.concat(F.lit("["), F.array_join("classes", ","), F.lit("]")),
        "ts_key",
    )
    return summaries.select(*CLIP_KEY, "started_at", line.alias("line"))


def write_listing(summaries: DataFrame, destination: str | Location) -> DataFrame:
    """Write the clip lines to a new directory, newest first with a count footer, and return them.

    The part files are ordered by name, so `cat part-*` prints the listing.
    """
    lines = materialize(format_clip_lines(summaries))
    footer = lines.agg(F.format_string(_FOOTER_FORMAT, F.count("*")).alias("line"))
    listing = sort_newest_first(lines.unionByName(footer, allowMissingColumns=True))
    listing.select("line").write.text(str(destination))
    return sort_newest_first(lines)


def print_listing(summaries: DataFrame) -> None:
    """Print the listing to stdout, fetching one partition at a time."""
    clip_count = 0
    for (line,) in (
        sort_newest_first(format_clip_lines(summaries)).select("line").toLocalIterator()
    ):
        print(line)
        clip_count += 1
    print(_FOOTER_FORMAT % clip_count)


def report_clips(
    spark: SparkSession,
    catalog_location: str | Location,
    destination: str | Location | None = None,
    *,
    tier: str | None = None,
    class_name: str | None = None,
    days: int | None = None,
    now: datetime | None = None,
    raw_prefix: str = RAW_PREFIX,
) -> None:
    """List a catalog's clips, optionally filtered by tier, class and a lookback window in days.

    The report is written to the `destination` directory, or printed if none is given.
    """
    since = None if days is None else days_before(days, now)
    detections = filter_detections(
        open_catalog(spark, catalog_location),
        tier=tier,
        class_name=class_name,
        since=since,
    )
    summaries = summarize_clips(detections, raw_prefix)
    if destination is None:
        print_listing(summaries)
    else:
        write_listing(summaries, destination)
