"""The ledger: an append-only directory of JSON Lines files that tracks processed clip files.

A ledger with few files is read with Spark's text source. One with many files (e.g. one per clip)
is listed, read and compacted on the executors, so no single process holds the full file listing.
"""

import logging
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from framewell.functions.instants import ISO_FORMAT, resolve_now
from framewell.functions.keys import percent_decode
from framewell.operators import ledger_lines
from framewell.session import empty_dataframe
from framewell.sources import folder_tree
from framewell.sources.location import Location, unique_name
from framewell.sources.quarantine import quarantine_rows
from framewell.sources.scratch import materialize, materialize_split

logger = logging.getLogger(__name__)

_ENTRIES_PER_FILE = 500_000


class DamagedLedgerError(ValueError):
    """Raised when a strict read finds a line that is neither blank nor a valid entry."""


def _strip_carriage_return(col_name: str) -> Column:
    stripped = F.left(col_name, F.length(col_name) - 1)
    return (
        F.when(F.col(col_name).endswith("\r"), stripped)
        .otherwise(F.col(col_name))
        .alias("line")
    )


def _raise_if_corrupt(corrupt_df: DataFrame) -> None:
    if row := corrupt_df.first():
        raise DamagedLedgerError(f"{row.file_key} has a damaged line: {row.line!r}")


class Ledger:
    """Reads and appends to the ledger in a catalog's `_manifest` directory."""

    def __init__(self, spark: SparkSession, catalog_location: str | Location) -> None:
        self.spark = spark
        self._catalog = Location(spark, catalog_location)
        self.folder = self._catalog / "_manifest"

    def entries(self, *, strict: bool = False, quarantine: bool = False) -> DataFrame:
        """Return `key` and `processed_at` for each entry. A missing ledger is treated as empty.

        Corrupt lines are skipped. With `strict`, any corrupt line fails the read. With
        `quarantine`, the ledger is parsed once, eagerly, and corrupt lines are copied to
        `_quarantine/ledger_lines`.
        """
        return ledger_lines.parse_timestamps(
            self._sound(self._lines(), strict, quarantine)
        )

    def keys(self, *, strict: bool = False, quarantine: bool = False) -> DataFrame:
        """Return the distinct `key` values in `entries`, without the cost of parsing timestamps."""
        return self._sound(self._lines(), strict, quarantine).select("key").distinct()

    def marks(self, *, strict: bool = False, quarantine: bool = False) -> DataFrame:
        """Return one row per key in `entries`, with its entry count and when it was recorded."""
        return ledger_lines.count_entries_per_key(
            self.entries(strict=strict, quarantine=quarantine)
        )

    def damaged_lines(self) -> DataFrame:
        """Return `file_key` and `line` for each corrupt line."""
        return ledger_lines.filter_corrupt_lines(self._lines())

    def append(self, keys_df: DataFrame, now: datetime | None = None) -> list[str]:
        """Append each `key` with the same timestamp and return the new file paths.

        No file is written if the input is empty.
        """
        return self._write(
            keys_df.select("key", F.lit(resolve_now(now)).alias("processed_at"))
        )

    def compact(self) -> None:
        """Compact the ledger into a few files, keeping only the latest entry for each key.

        Only files present at the start are compacted, so concurrent appends are preserved.
        The old files move to `_history` after the new ones are written. A failure between the two
        steps leaves duplicate entries, which are harmless.
        """
        files = self._files()
        entries_df = ledger_lines.parse_timestamps(
            self._sound(self._read(files), False, True)
        )
        max_processed_at = F.max("processed_at").alias("processed_at")
        self._write(materialize(entries_df.groupBy("key").agg(max_processed_at)))
        folder_tree.move(
            self.folder, files, self._catalog / "_history" / unique_name() / "ledger"
        )

    def _files(self) -> DataFrame | list[str]:
        if not self.folder.holds_more_than(folder_tree.FEW_FILES):
            return self.folder.glob()
        return folder_tree.list_files(self.folder).filter(
            ~F.col("key").rlike("(^|/)[_.]")
        )

    def _lines(self) -> DataFrame:
        return self._read(self._files())

    def _read(self, files: DataFrame | list[str]) -> DataFrame:
        """Read files as `file_key` and `line` rows. Both read paths strip a file's leading BOM."""
        if isinstance(files, DataFrame):
            missing_error = F.raise_error(
                F.concat(F.lit("a ledger file is gone or archived: "), "key")
            )
            text = F.regexp_replace(
                F.coalesce("content", missing_error).cast("string"), "^\ufeff", ""
            )
            file_name = F.substring_index("key", "/", -1)
            lines_df = folder_tree.read(self.folder, files)
            lines_df = lines_df.select(
                "key", F.explode_outer(F.split(text, "\n")).alias("value")
            )
        elif files:
            paths = [(self.folder / file_name).pattern for file_name in files]
            file_name = percent_decode(F.col("_metadata.file_name"))
            lines_df = self.spark.read.text(
                paths, lineSep="\n", recursiveFileLookup=True
            )
        else:
            return empty_dataframe(self.spark, "file_key string, line string")
        return lines_df.select(
            file_name.alias("file_key"), _strip_carriage_return("value")
        )

    def _sound(self, lines_df: DataFrame, strict: bool, quarantine: bool) -> DataFrame:
        """Parse ledger lines and return `key` and `time_text` for the valid entries."""
        is_valid = F.col("key").isNotNull()
        corrupt_record = F.when(~is_valid, F.struct("file_key", "line")).alias("flaw")
        parsed_df = ledger_lines.parse_lines(lines_df).select(
            "key", "time_text", corrupt_record
        )
        if quarantine:
            valid_df, corrupt_df = materialize_split(parsed_df, is_valid)
        else:
            valid_df = parsed_df.filter(is_valid)
            corrupt_df = parsed_df.filter(~is_valid)
        corrupt_df = corrupt_df.select("flaw.*")
        if strict:
            _raise_if_corrupt(corrupt_df)
        elif quarantine:
            quarantine_rows(
                corrupt_df,
                self._catalog / "_quarantine" / "ledger_lines",
                corrupt_df.columns,
            )
        return valid_df.drop("flaw")

    def _write(self, entries_df: DataFrame) -> list[str]:
        """Stage the entries, then commit each file atomically in ascending key order.

        The highest key takes precedence for a clip-day. If a failure left it recorded without a
        lower key for the same clip-day, the next run would load only the lower key and overwrite
        the higher key's data.
        """
        if entries_df.isEmpty():
            return []
        staging_dir = self._catalog / "_history" / unique_name()
        writer = entries_df.orderBy("key").write.option(
            "maxRecordsPerFile", _ENTRIES_PER_FILE
        )
        writer.option("timeZone", "UTC").json(
            str(staging_dir), timestampFormat=ISO_FORMAT
        )
        file_names = staging_dir.glob()
        self.folder.make_folder()
        for file_name in file_names:
            (staging_dir / file_name).move_to(self.folder / file_name)
        logger.info("%s gained %d file(s)", self.folder, len(file_names))
        return [str(self.folder / file_name) for file_name in file_names]
