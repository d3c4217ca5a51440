"""Order statistics for groups too large to sort in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BUCKET_BITS = 24


def most_frequent(value_col: str, count_col: str) -> Column:
    """Return an aggregate for the mode of pre-counted values; ties go to the smallest value."""
    return F.min(F.struct(-F.col(count_col), value_col))[value_col]


def exact_percentiles(
    df: DataFrame, key_col: str, value_col: str, percents: Sequence[int]
) -> DataFrame:
    """Compute exact nearest-rank percentiles of an integer column per key.

    Each percentile is the value at rank ceil(n * percent / 100) among the key's n non-null values.
    A histogram of the values' high bits locates the bucket containing each rank, so only that
    bucket's distinct values are sorted. Returns `key_col`, `percent` and `value_col`.
    """
    bucketed_df = df.filter(F.col(value_col).isNotNull()).select(
        key_col, value_col, F.shiftright(value_col, _BUCKET_BITS).alias("bucket")
    )
    key_window = Window.partitionBy(key_col)
    target_rank = F.call_function(
        "div", F.col("total") * F.col("percent") + 99, F.lit(100)
    )
    target_buckets_df = (
        bucketed_df.groupBy(key_col, "bucket")
        .agg(F.count("*").alias("size"))
        .withColumn("total", F.sum("size").over(key_window))
        .withColumn(
            "before", F.sum("size").over(key_window.orderBy("bucket")) - F.col("size")
        )
        .withColumn("percent", F.explode(F.lit(list(percents))))
        .withColumn("offset", target_rank - F.col("before"))
        .filter(F.col("offset").between(1, F.col("size")))
        .select(key_col, "bucket", "percent", "offset")
    )
    cumulative_count = F.sum("count").over(
        Window.partitionBy(key_col, "percent").orderBy(value_col)
    )
    return (
        bucketed_df.join(target_buckets_df, [key_col, "bucket"])
        .groupBy(key_col, "percent", "offset", value_col)
        .count()
        .withColumn("reached", cumulative_count)
        .filter(F.col("reached") >= F.col("offset"))
        .groupBy(key_col, "percent")
        .agg(F.min(value_col).alias(value_col))
    )
