"""Quarantine tables that store rejected records for manual review."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from framewell.session import is_known_empty
from framewell.sources.location import Location


def quarantine_rows(
    df: DataFrame, quarantine_dir: Location, key_cols: Sequence[str]
) -> None:
    """Append rows to a Parquet quarantine table partitioned by discovery date, `found_on`.

    Every rerun encounters the same bad records, so rows that match an existing row on `key_cols`
    are skipped. No data file is written if there are no new rows.
    """
    if is_known_empty(df):
        return
    existing_df = quarantine_dir.read_parquet(df.select(*key_cols).schema)
    (
        df.join(existing_df, list(key_cols), "left_anti")
        .hint("rebalance")
        .withColumn("found_on", F.current_date())
        .write.partitionBy("found_on")
        .mode("append")
        .parquet(str(quarantine_dir))
    )
