"""Register the catalog's data directory as an external table in the metastore.

The table `{name}_files` contains every date partition. `{name}` is a view over it, filtered from a
start date through the date returned by the `{name}_clock` view, so future-dated partitions become
visible automatically on their date. While a commit moves files, the view first hides the incoming
files and then the outgoing ones, so readers switch from the old rows to the new rows atomically.

Each table has a marker file next to the data, which lets any writer sharing its metastore keep it
up to date. Readers never need to repair or refresh the table.
"""

import re
from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from framewell.functions.instants import as_utc
from framewell.schema import DETECTIONS
from framewell.sources.location import Location

# Column types that other engines read from Parquet exactly as Spark does.
PORTABLE_TYPES = ("string", "int", "bigint", "float", "timestamp", "date")

_MARKERS_DIR = "_tables"
_FIRST_DATE_PROPERTY = "framewell.first_date"

# The current UTC date in any session time zone, and a row's file path relative to the data root.
_TODAY_SQL = "date_from_unix_date(int(unix_seconds(current_timestamp()) DIV 86400))"
_FILE_PATH_SQL = (
    "url_decode(replace(substring_index(_metadata.file_path, '/', -2), '+', '%2B'))"
)


def _quote_identifier(*parts: str) -> str:
    for part in parts:
        if not re.fullmatch(r"\w+", part, re.ASCII):
            raise ValueError(
                f"names hold only letters, digits and underscores, unlike {part!r}"
            )
    return ".".join(f"`{part}`" for part in parts)


def _relation_names(database: str, table: str) -> list[str]:
    """Return the qualified names of the public view, the files table and the clock view."""
    return [
        _quote_identifier(database, table + suffix)
        for suffix in ("", "_files", "_clock")
    ]


def _clock_sql(today: date | None) -> str:
    return f"SELECT {_TODAY_SQL if today is None else f'DATE {_quote_literal(today)}'} AS today"


def _quote_literal(value: object) -> str:
    return "'" + re.sub(r"(['\\])", r"\\\1", str(value)) + "'"


def column_definitions(schema: StructType) -> str:
    """Render a schema as column DDL for `CREATE TABLE`, rejecting non-portable types."""
    definitions = []
    for field in schema:
        data_type = field.dataType.simpleString()
        if data_type not in PORTABLE_TYPES:
            raise ValueError(
                f"column {field.name} is {data_type}, not one of {PORTABLE_TYPES}"
            )
        definitions.append(f"{_quote_identifier(field.name)} {data_type}")
    return ", ".join(definitions)


def register_table(
    spark: SparkSession,
    location: str | Location,
    database: str,
    table: str = "detections",
    start_date: date | None = None,
    *,
    today: date | None = None,
    database_location: str | Location | None = None,
) -> str:
    """Register a date-partitioned directory as a table and return its qualified name.

    The database and table are created only if they do not exist, and dropping the table keeps the
    data files. The last visible date is `today`, or the current UTC date at query time if omitted.
    Without `start_date` there is no lower bound.
    """
    data_dir = Location(spark, location).make_folder()
    view, files_table, clock_view = _relation_names(database, table)
    location_clause = (
        ""
        if database_location is None
        else f"LOCATION {_quote_literal(database_location)}"
    )
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(database)} {location_clause}"
    )
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {files_table} ({column_definitions(DETECTIONS)}) USING parquet "
        f"PARTITIONED BY (date) LOCATION {_quote_literal(data_dir)} "
        f"TBLPROPERTIES ('{_FIRST_DATE_PROPERTY}' = '{start_date or date.min}')"
    )
    marker = data_dir / _MARKERS_DIR / f"{database}.{table}"
    if not marker.exists():
        marker.write_text("")
    _add_new_partitions(data_dir, files_table)
    spark.sql(f"CREATE VIEW IF NOT EXISTS {clock_view} AS {_clock_sql(today)}")
    spark.sql(
        f"CREATE VIEW IF NOT EXISTS {view} AS {_visible_rows_sql(spark, files_table, clock_view)}"
    )
    return f"{database}.{table}"


def set_clock(spark: SparkSession, table_name: str, now: datetime | None) -> None:
    """Pin a registered table's clock to the UTC date of `now`, or restore real time if None."""
    *_, clock_view = _relation_names(*table_name.split("."))
    spark.sql(f"ALTER VIEW {clock_view} AS {_clock_sql(now and as_utc(now).date())}")


def drop_table(spark: SparkSession, database: str, table: str = "detections") -> None:
    """Drop a table and its views from the metastore, keeping the data files."""
    view, files_table, clock_view = _relation_names(database, table)
    if spark.catalog.databaseExists(database):
        spark.sql(f"DROP VIEW IF EXISTS {view}")
        spark.sql(f"DROP VIEW IF EXISTS {clock_view}")
        spark.sql(f"DROP TABLE IF EXISTS {files_table}")


def refresh_tables(data_dir: Location, hidden: Sequence[str] = ()) -> None:
    """Refresh every table registered on `data_dir` to expose all files except those in `hidden`."""
    spark = data_dir.spark
    for marker in (data_dir / _MARKERS_DIR).glob():
        view, files_table, clock_view = _relation_names(*marker.split("."))
        if spark.catalog.tableExists(files_table):
            _add_new_partitions(data_dir, files_table)
            spark.sql(
                f"ALTER VIEW {view} AS {_visible_rows_sql(spark, files_table, clock_view, hidden)}"
            )


def _visible_rows_sql(
    spark: SparkSession, files_table: str, clock_view: str, hidden: Sequence[str] = ()
) -> str:
    start_date = dict(spark.sql(f"SHOW TBLPROPERTIES {files_table}").collect())[
        _FIRST_DATE_PROPERTY
    ]
    query = f"SELECT * FROM {files_table} WHERE date >= '{start_date}' AND date <= (SELECT today FROM {clock_view})"
    return (
        f"{query} AND {_FILE_PATH_SQL} NOT IN ({', '.join(map(_quote_literal, hidden))})"
        if hidden
        else query
    )


def _add_new_partitions(data_dir: Location, files_table: str) -> None:
    spark = data_dir.spark
    registered = {
        row.partition for row in spark.sql(f"SHOW PARTITIONS {files_table}").collect()
    }
    new_dates = [
        path.removeprefix("date=")
        for path in data_dir.glob("date=*")
        if path not in registered
    ]
    if partition_specs := " ".join(f"PARTITION (date = '{day}')" for day in new_dates):
        spark.sql(f"ALTER TABLE {files_table} ADD IF NOT EXISTS {partition_specs}")
    spark.catalog.refreshTable(files_table)
