"""Data skew handling to keep tasks balanced when one key has a large share of the rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from framewell.sources.scratch import materialize_likely_empty

# Session config for the maximum rows of a single group per task. It never affects results.
MAX_GROUP_ROWS_CONF = "spark.framewell.maxGroupRows"
_DEFAULT_MAX_GROUP_ROWS = 250_000


def get_max_group_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows of a single group to process in one task."""
    return int(spark.conf.get(MAX_GROUP_ROWS_CONF, str(_DEFAULT_MAX_GROUP_ROWS)))


def split_hot_keys(
    rows: DataFrame,
    keys: Sequence[Column | str],
    *,
    per: Sequence[Column] = (),
    weight: int = 1,
) -> tuple[DataFrame, DataFrame]:
    """Split rows into regular groups and hot groups, which are too large for one task.

    Regular groups can then use the cheapest plan, and only hot groups need a skew-aware one.
    Group sizes are computed eagerly, in one scan of the keys. In the common case of no hot keys,
    `rows` is returned unchanged and the optimizer prunes everything built on the empty second
    DataFrame.

    Args:
        per: Extra columns that define subgroups. A group is hot if any subgroup exceeds the limit.
        weight: Row count multiplier, for operations whose cost grows faster than the group size.
    """
    max_group_rows = get_max_group_rows(rows.sparkSession)

    # Group by hash to keep shuffle rows small. A collision only sends a group down the slower path.
    key_hash = F.xxhash64(*keys)
    counts_df = rows.groupBy(key_hash.alias("hot_group"), *per).count()
    hot_keys_df = materialize_likely_empty(
        counts_df.filter(F.col("count") * weight > max_group_rows).select("hot_group")
    )
    if hot_keys_df.isEmpty():
        return rows, rows.limit(0)
    is_hot = key_hash == F.col("hot_group")
    return rows.join(hot_keys_df, is_hot, "left_anti"), rows.join(
        hot_keys_df, is_hot, "left_semi"
    )


def join_aggregate(
    rows: DataFrame, aggregate_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join rows to an aggregate grouped by `on`, keeping the join eligible for skew optimization.

    Adaptive query execution (AQE) splits a hot key across tasks only if both sides of the join
    come directly from a shuffle, which an aggregate on the join key does not. Passing the aggregate
    through a generator hides its partitioning and forces that small extra shuffle.
    """
    return rows.join(
        aggregate_df.select(F.inline(F.array(F.struct("*")))), list(on), how
    )
