"""Helpers for passing input columns through operators, building join keys and numbering rows."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from framewell.operators.skew import get_max_group_rows
from framewell.sources.scratch import materialize

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_BUCKETS_PER_TASK = 8


def document_key() -> Column:
    """Build a null-safe join key from the document id and a hash of the text.

    The key's type is unchanged by a Parquet round trip. Otherwise joins would add a cast and could
    not reuse an existing shuffle on the key.
    """
    text_hash = F.when(F.isnotnull("text"), F.xxhash64("text"))
    return F.struct("doc_id", text_hash.alias("text_hash")).alias("identity")


def nest_columns(rows: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Nest all input columns in the `row` struct to avoid name collisions with working columns."""
    return rows.select(F.struct("*").alias("row"), *extra_cols)


def unnest_columns(rows: DataFrame, **result_cols: Column) -> DataFrame:
    """Flatten the `row` struct, adding result columns or replacing those with the same name."""
    row = F.col("row")
    for name, expr in result_cols.items():
        row = row.withField(name, expr)
    return rows.select(row.alias("row")).select("row.*")


def join_decisions(
    rows: DataFrame, decisions: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Join full documents with a narrow table of per-document decisions.

    The decisions table grows with the corpus, so it is never broadcast. Its partitions are tiny
    compared with the texts, so a shuffled hash join is used to avoid sorting the documents.
    """
    return rows.join(decisions.hint("shuffle_hash"), list(on), how)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once for an expression that uses it many times, such as inside a loop."""
    return F.transform(F.array(value), body)[0]


def checkpoint_and_free_shuffles(rows: DataFrame) -> DataFrame:
    """Write rows to the shared checkpoint directory and let Spark delete upstream shuffle files."""
    conf = rows.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(rows)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def _content(rows: DataFrame) -> list[Column]:
    """Build hash inputs for the `row` struct. Spark's hash functions skip nulls and reject maps."""
    hash_inputs = []
    for field in rows.schema["row"].dataType:
        value = F.col("row")[field.name]
        is_nested = field.dataType.typeName() in ("array", "map", "struct", "variant")
        hash_inputs += [value.isNull(), F.to_json(value) if is_nested else value]
    return hash_inputs


def number_rows(
    rows: DataFrame, within: Sequence[str] = ()
) -> tuple[DataFrame, DataFrame]:
    """Assign rows from `nest_columns` a contiguous, zero-based `number` in each `within` group.

    Rows are ordered by a content hash, so the numbering is independent of storage layout and
    partitioning. The hash's leading bits split each group into buckets, which are counted in one
    scan and numbered in parallel in a second. Only duplicate rows can skew a bucket; skewed buckets
    are range-repartitioned, using the source partition id to spread the duplicates.

    Returns the numbered rows and the `count` of each group.
    """
    spark = rows.sparkSession
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    hash_inputs = _content(rows)
    hashed = rows.select(
        "*",
        F.xxhash64(*hash_inputs).alias("hash"),
        F.hash(*hash_inputs).alias("tie_break"),
    )
    buckets_per_group = n_partitions if within else _BUCKETS_PER_TASK * n_partitions
    bucket = F.shiftright("hash", 64 - buckets_per_group.bit_length())
    hashed = hashed.withColumns({"bucket": bucket, "part": F.lit(0)})
    partition_keys = [*within, "bucket", "part"]
    sizes = checkpoint_and_free_shuffles(hashed.groupBy(*partition_keys).count())

    bucket_sizes = dict(sizes.groupBy("bucket").agg(F.sum("count")).collect())
    skew_threshold = max(
        get_max_group_rows(spark), sum(bucket_sizes.values()) // n_partitions
    )
    if skewed_buckets := [
        bucket for bucket, size in bucket_sizes.items() if size > skew_threshold
    ]:
        is_skewed = F.col("bucket").isin(skewed_buckets)
        repartitioned = checkpoint_and_free_shuffles(
            hashed.filter(is_skewed)
            .withColumn("part", F.spark_partition_id())
            .repartitionByRange(n_partitions, "hash", "tie_break", "part")
            .withColumn("part", F.spark_partition_id())
        )
        hashed = hashed.filter(~is_skewed).unionByName(repartitioned)
        sizes = checkpoint_and_free_shuffles(
            sizes.filter(~is_skewed).unionByName(
                repartitioned.groupBy(*partition_keys).count()
            )
        )

    cumulative_count = F.sum("count").over(
        Window.partitionBy(*within).orderBy("bucket", "part")
    )
    offsets = sizes.select(
        *partition_keys, (cumulative_count - F.col("count")).alias("before")
    )
    local_index = (
        F.row_number().over(
            Window.partitionBy(*partition_keys).orderBy("hash", "tie_break")
        )
        - 1
    )
    numbered = hashed.join(offsets, partition_keys).select(
        *rows.columns, (F.col("before") + local_index).alias("number")
    )
    return numbered, sizes.groupBy(*within).agg(F.sum("count").alias("count"))
