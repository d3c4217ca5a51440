"""Load, maintain and query a catalog of camera detections."""

import logging
import sys
from argparse import ArgumentParser, Namespace, RawTextHelpFormatter
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from framewell.analytics.clips import run_sql
from framewell.analytics.folders import describe_partitions
from framewell.functions.keys import RAW_PREFIX
from framewell.jobs import load, maintenance, report
from framewell.jobs.intake import SLICE_BYTES
from framewell.plans.registry import get_all_plans
from framewell.session import session_builder
from framewell.sources.catalog import (
    CATALOG_PREFIX,
    Catalog,
    ConcurrentChangeError,
    EmptyCatalogError,
    open_catalog,
)
from framewell.sources.ledger import DamagedLedgerError, Ledger
from framewell.sources.location import Location
from framewell.sources.named_table import register_table
from framewell.sources.raw_area import FolderArea
from framewell.streaming.ingest import start_upload_ingestion

_MAX_DISPLAY_ROWS = 50

# Failures whose message says all there is to know.
_EXPECTED_ERRORS = (
    ConcurrentChangeError,
    DamagedLedgerError,
    EmptyCatalogError,
    FileNotFoundError,
    load.FaultyClipError,
)


def _catalog(spark: SparkSession, args: Namespace) -> Catalog:
    return Catalog(spark, Location(spark, args.root) / args.catalog_prefix)


def _open_raw_area(spark: SparkSession, args: Namespace) -> FolderArea:
    inventory = spark.read.parquet(args.inventory) if args.inventory else None
    return FolderArea(spark, args.root, inventory)


def _write_or_show(rows: DataFrame, args: Namespace) -> None:
    if args.output:
        rows.write.parquet(args.output)
    else:
        rows.show(_MAX_DISPLAY_ROWS, truncate=False)


def sync(spark: SparkSession, args: Namespace) -> None:
    """Load the clip files that are not in the ledger yet."""
    result = load.sync(
        spark,
        args.root,
        args.raw_prefix,
        args.catalog_prefix,
        area=_open_raw_area(spark, args),
        slice_bytes=args.slice_bytes,
        dry_run=args.dry_run,
        strict=args.strict,
        strict_ledger=args.strict,
    )
    if args.output:
        result.files.write.parquet(args.output)
    for status, files in sorted(result.files.groupBy("status").count().collect()):
        print(f"{status}: {files} clip file(s)")
    print(f"{len(result.files_written)} data file(s) written")


def follow(spark: SparkSession, args: Namespace) -> None:
    """Load clip files as they arrive, until stopped."""
    trigger = {"availableNow": True} if args.once else {"processingTime": args.every}
    job = start_upload_ingestion(
        spark,
        args.root,
        args.raw_prefix,
        args.catalog_prefix,
        open_area=lambda: _open_raw_area(spark, args),
        slice_bytes=args.slice_bytes,
        **trigger,
    )
    job.query.awaitTermination()


def validate(spark: SparkSession, args: Namespace) -> None:
    """List and quarantine the faulty clip files, loading nothing."""
    verdicts = load.validate_files(
        _open_raw_area(spark, args), _catalog(spark, args), args.raw_prefix
    )
    _write_or_show(verdicts.dropna(subset="fault"), args)


def reload(spark: SparkSession, args: Namespace) -> None:
    """Load again the clip files that changed after their load."""
    area = _open_raw_area(spark, args)
    catalog = _catalog(spark, args)
    files = load.reload_changed(
        area, catalog, args.raw_prefix, slice_bytes=args.slice_bytes
    )
    _write_or_show(files, args)


def backfill(spark: SparkSession, args: Namespace) -> None:
    """Rebuild a range of capture dates from the clip files."""
    area = _open_raw_area(spark, args)
    catalog = _catalog(spark, args)
    days = load.backfill(
        area, catalog, args.first, args.last, args.raw_prefix, args.slice_bytes
    )
    _write_or_show(days, args)


def remove_orphans(spark: SparkSession, args: Namespace) -> None:
    """Take the clips whose video is gone out of the catalog."""
    uploads = Location(spark, args.root) / args.raw_prefix
    if not uploads.exists():
        raise FileNotFoundError(
            f"{uploads} does not exist, so every clip would be an orphan"
        )
    area = FolderArea(spark, args.root)
    _write_or_show(
        maintenance.remove_orphans(_catalog(spark, args), area, args.raw_prefix), args
    )


def restore(spark: SparkSession, args: Namespace) -> None:
    """Rebuild lost clip files from the catalog."""
    area = FolderArea(spark, args.root)
    detections = _catalog(spark, args).read()
    files = maintenance.restore_clip_files(detections, area, args.root, args.raw_prefix)
    _write_or_show(files.select("key", "packets"), args)


def describe(spark: SparkSession, args: Namespace) -> None:
    """Count the rows, clips and files of each capture date, latest first."""
    _write_or_show(
        describe_partitions(_catalog(spark, args)).orderBy("date", ascending=False),
        args,
    )


def compact(spark: SparkSession, args: Namespace) -> None:
    """Merge the small files of the catalog and of its ledger."""
    catalog = _catalog(spark, args)
    change = maintenance.compact_catalog(catalog, args.target_bytes)
    Ledger(spark, catalog.location).compact()
    print(f"{len(change.files_written)} data file(s) written")


def register(spark: SparkSession, args: Namespace) -> None:
    """Publish the catalog as an external table in the session's metastore."""
    data = _catalog(spark, args).data
    print(register_table(spark, data, args.database, args.table, args.start_date))


def clips(spark: SparkSession, args: Namespace) -> None:
    """List clips, newest first, each with the key of its video."""
    report.report_clips(
        spark,
        _catalog(spark, args).location,
        args.output,
        tier=args.tier,
        class_name=args.class_name,
        days=args.days,
        raw_prefix=args.raw_prefix,
    )


def sql(spark: SparkSession, args: Namespace) -> None:
    """Run a statement over the view `detections`."""
    detections = open_catalog(spark, _catalog(spark, args).location)
    _write_or_show(run_sql(detections, args.statement, dict(args.bind)), args)


def plan(spark: SparkSession, args: Namespace) -> None:
    """Run a ready-made plan over a snapshot."""
    _write_or_show(get_all_plans()[args.name](spark, args.snapshot), args)


def _format_plan_list() -> str:
    return "\n".join(
        f"{name}\n    {run.__doc__}" for name, run in get_all_plans().items()
    )


def _assignment(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


def _build_parser() -> ArgumentParser:
    assignments = {
        "type": _assignment,
        "action": "append",
        "default": [],
        "metavar": "NAME=VALUE",
    }
    site = ArgumentParser(add_help=False)
    site.add_argument(
        "root", help="the folder or bucket that holds the uploads and the catalog"
    )
    site.add_argument("--raw-prefix", default=RAW_PREFIX, help="default: %(default)s")
    site.add_argument(
        "--catalog-prefix", default=CATALOG_PREFIX, help="default: %(default)s"
    )
    listing = ArgumentParser(add_help=False, parents=[site])
    listing.add_argument(
        "--inventory", metavar="TABLE", help="a Parquet listing of the uploads"
    )
    loading = ArgumentParser(add_help=False, parents=[listing])
    loading.add_argument(
        "--slice-bytes", type=int, default=SLICE_BYTES, help="per commit"
    )
    output = ArgumentParser(add_help=False)
    output.add_argument(
        "--output", metavar="FOLDER", help="a new folder for the whole result"
    )

    parser = ArgumentParser(prog="framewell", description=__doc__)
    parser.add_argument("--conf", help="a Spark setting", **assignments)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(
        run: Callable[..., None], *options: ArgumentParser
    ) -> Callable[..., object]:
        name = run.__name__.replace("_", "-")
        text = run.__doc__
        subparser = commands.add_parser(
            name,
            parents=options,
            help=text,
            description=text,
            formatter_class=RawTextHelpFormatter,
        )
        subparser.set_defaults(run=run)
        return subparser.add_argument

    option = command(sync, loading, output)
    option(
        "--dry-run", action="store_true", help="count pending files and change nothing"
    )
    option(
        "--strict",
        action="store_true",
        help="fail at a faulty file or damaged ledger line",
    )

    option = command(follow, loading)
    option(
        "--every", default="1 minute", help="how often to look; default: %(default)s"
    )
    option(
        "--once", action="store_true", help="stop when all files present now are loaded"
    )

    command(validate, listing, output)
    command(reload, loading, output)
    for run in (remove_orphans, restore, describe):
        command(run, site, output)

    option = command(backfill, loading, output)
    option(
        "first", type=date.fromisoformat, help="the first capture date, as YYYY-MM-DD"
    )
    option("last", type=date.fromisoformat, help="the last capture date, included")

    option = command(compact, site)
    option("--target-bytes", type=int, default=maintenance.TARGET_FILE_BYTES)

    option = command(register, site)
    option("database")
    option("--table", default="detections", help="default: %(default)s")
    option("--start-date", type=date.fromisoformat, help="hide earlier capture dates")

    option = command(clips, site, output)
    option("--tier", help="such as hits or near_misses")
    option("--class", dest="class_name", help="such as person")
    option(
        "--days", type=int, help="only what was captured in this many times 24 hours"
    )

    option = command(sql, site, output)
    option("statement")
    option("--bind", help="the text that :NAME stands for", **assignments)

    option = command(plan, output)
    option("name", choices=get_all_plans(), metavar="name", help=_format_plan_list())
    option("snapshot", help="the folder of the snapshot's Parquet tables")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command, and return its exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("framewell").setLevel(logging.INFO)
    spark = session_builder().config(map=dict(args.conf)).getOrCreate()
    try:
        args.run(spark, args)
    except _EXPECTED_ERRORS as error:
        print(f"framewell: {error}", file=sys.stderr)
        return 1
    return 0
