"""Plan inputs: a snapshot's tables, read in place or restored to scratch storage."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from framewell.operators import ledger_lines
from framewell.schema import LISTING
from framewell.session import run_concurrently
from framewell.sources import folder_tree
from framewell.sources.catalog import CATALOG_PREFIX, Catalog, EmptyCatalogError
from framewell.sources.ledger import Ledger
from framewell.sources.raw_area import TableArea
from framewell.sources.scratch import create_scratch_folder
from framewell.sources.snapshot import read_table

# Plans use a fixed current time so that their results are reproducible.
NOW = datetime(2026, 8, 14, 12, tzinfo=UTC)
TODAY = NOW.date()
MONTH_START = datetime(2026, 8, 1, tzinfo=UTC)


def detections(spark: SparkSession, snapshot: str) -> DataFrame:
    """Read the snapshot's catalog, raising `EmptyCatalogError` if it has no data files."""
    df = read_table(spark, snapshot, "detections")
    if not df.inputFiles():
        raise EmptyCatalogError(
            f"the catalog of the snapshot {snapshot} holds no data files"
        )
    return df


def listing(spark: SparkSession, snapshot: str) -> DataFrame:
    """List the snapshot's raw objects without their content."""
    return read_table(spark, snapshot, "raw_objects").select(*LISTING.names)


def raw_area(spark: SparkSession, snapshot: str) -> TableArea:
    """Open the snapshot's raw objects as an upload area."""
    return TableArea(read_table(spark, snapshot, "raw_objects"))


def read_numbered_ledger_lines(spark: SparkSession, snapshot: str) -> DataFrame:
    """Read the snapshot's ledger lines, each with its source file and line number."""
    return ledger_lines.split_lines(read_table(spark, snapshot, "ledger_files"))


def read_ledger_entries(spark: SparkSession, snapshot: str) -> DataFrame:
    """Read the snapshot's ledger entries."""
    return ledger_lines.entries(read_numbered_ledger_lines(spark, snapshot))


class Site:
    """A new, empty storage root into which parts of a snapshot can be restored."""

    def __init__(self, spark: SparkSession, snapshot: str) -> None:
        self._spark, self._snapshot = spark, snapshot
        self.root = create_scratch_folder(spark)
        self.catalog = Catalog(spark, self.root / CATALOG_PREFIX)
        self.ledger = Ledger(spark, self.catalog.location)

    def with_catalog(self) -> "Site":
        """Restore the detections, partitioned by date."""
        self.catalog.append(detections(self._spark, self._snapshot))
        return self

    def with_ledger(self) -> "Site":
        """Restore the ledger lines verbatim, including corrupt ones, into compacted files."""
        self._ledger_files().select("content").write.text(str(self.ledger.folder))
        return self

    def with_ledger_files(self) -> "Site":
        """Restore each ledger file separately, preserving the small-file layout."""
        files_df = self._ledger_files().withColumn(
            "content", F.col("content").cast("binary")
        )
        folder_tree.write(self.ledger.folder, folder_tree.repartition_for_io(files_df))
        return self

    def with_catalog_and_ledger(self) -> "Site":
        """Restore the detections and the ledger lines concurrently."""
        run_concurrently(self._spark, self.with_catalog, self.with_ledger)
        return self

    def _ledger_files(self) -> DataFrame:
        # Prepend a newline so a leading byte order mark is read as line content, not as a file BOM.
        return read_table(self._spark, self._snapshot, "ledger_files").select(
            F.concat(F.sha1("file_key"), F.lit(".jsonl")).alias("key"),
            F.concat(F.lit("\n"), "body").alias("content"),
        )
