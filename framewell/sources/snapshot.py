"""Read snapshots: Parquet exports of a site's uploads, ledger, catalog and feed."""

from pyspark.sql import DataFrame, SparkSession

from framewell import schema
from framewell.session import configure

TABLE_SCHEMAS = {
    "detections": schema.DETECTIONS,
    "raw_objects": schema.RAW_OBJECTS,
    "ledger_files": schema.LEDGER_FILES,
    "redone_detections": schema.REPROCESSED_DETECTIONS,
    "edge_feed": schema.EDGE_FEED,
    "clip_searches": schema.CLIP_SEARCHES,
}


def read_table(spark: SparkSession, snapshot_dir: str, table_name: str) -> DataFrame:
    """Read `{snapshot_dir}/{table_name}.parquet` (file or directory) with its predefined schema."""
    return (
        configure(spark)
        .read.schema(TABLE_SCHEMAS[table_name])
        .parquet(f"{snapshot_dir}/{table_name}.parquet")
    )
