"""Statistics for each date partition of a stored catalog."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from framewell.analytics.clips import summarize_clip_days
from framewell.schema import CLIP_KEY
from framewell.sources.catalog import Catalog


def count_files_per_date(catalog: Catalog) -> DataFrame:
    """Count the data `files` in each `date` partition without opening them."""
    return catalog.file_sizes().groupBy("date").agg(F.count("*").alias("files"))


def describe_partitions(catalog: Catalog) -> DataFrame:
    """Return each partition's row count, clip count, time span and file count.

    `split_clips` counts the clips that also have rows in other partitions.
    """
    partition_dir = F.concat(F.lit("date="), F.col("date").cast("string"))
    return (
        summarize_clip_days(catalog.read())
        .withColumn("days", F.count("*").over(Window.partitionBy(*CLIP_KEY)))
        .groupBy("date", partition_dir.alias("folder"))
        .agg(
            F.sum("detections").alias("detections"),
            F.count("*").alias("clips"),
            F.count_if(F.col("days") > 1).alias("split_clips"),
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
        )
        .join(count_files_per_date(catalog), "date")
    )
