"""Separate template boilerplate from article content using counts across all pages of a host.

Applies the rules in `articles` to page outlines, which store hashes instead of text. Every count
is a Spark aggregation, so no task needs to load all pages of a host.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from framewell.llm.articles import MIN_ARTICLES, MIN_TEMPLATE_SHARE, RECURRING_SHARE
from framewell.llm.rows import checkpoint_and_free_shuffles
from framewell.operators.skew import join_aggregate


def _select_outlines(outlines_df: DataFrame) -> DataFrame:
    """Select each page's first outline that has either a plausible title or no title.

    A title shared by nearly all articles in the same slot is the site name. A title in a distant
    header may be too, so it is rejected unless enough articles show that it varies.
    """
    count, total = F.col("count"), F.col("total")
    titles_df = outlines_df.filter(F.isnotnull("title")).select(
        "page", "rank", "title.*"
    )
    title_counts_df = checkpoint_and_free_shuffles(
        titles_df.groupBy("slot", "text_hash").agg(
            F.count_distinct("body").alias("count")
        )
    )
    if title_counts_df.isEmpty():
        return outlines_df
    title_counts_df = join_aggregate(
        title_counts_df,
        title_counts_df.groupBy("slot").agg(F.sum(count).alias("total")),
        ["slot"],
    )
    is_site_name = (count >= MIN_ARTICLES) & (count > MIN_TEMPLATE_SHARE * total)
    is_ambiguous = F.col("is_distant") & (total < MIN_ARTICLES)
    first_valid_rank = F.min(F.when(~is_site_name & ~is_ambiguous, F.col("rank")))
    selected_ranks_df = (
        join_aggregate(titles_df, title_counts_df, ["slot", "text_hash"])
        .groupBy("page")
        .agg(F.coalesce(first_valid_rank, F.max("rank") + 1).alias("choice"))
    )
    joined_df = outlines_df.join(selected_ranks_df, "page", "left")
    return checkpoint_and_free_shuffles(
        joined_df.filter(F.col("rank") == F.zeroifnull("choice"))
    )


def _assign_slots(blocks_df: DataFrame) -> DataFrame:
    """Add a `slot` column: a hash of the block's path and the ordinals that are stable across pages.

    As in wrapper induction, siblings of the same type are matched by position only if their count
    is fixed.
    """
    has_fixed_count = F.max("articles") > MIN_TEMPLATE_SHARE * F.sum("articles")
    sibling_counts_df = checkpoint_and_free_shuffles(
        blocks_df.select(
            "path", "article", F.posexplode("siblings").alias("level", "number")
        )
        .groupBy("path", "level", "number")
        .agg(F.count_distinct("article").alias("articles"))
        .groupBy("path", "level")
        .agg(F.when(has_fixed_count, F.max_by("number", "articles")).alias("number"))
        .groupBy("path")
        .agg(
            F.sort_array(F.collect_list(F.struct("level", "number")))["number"].alias(
                "usual"
            )
        )
    )
    stable_ordinals = F.transform(
        "ordinals",
        lambda n, level: F.when(
            F.get("siblings", level) == F.get("usual", level), n
        ).otherwise(0),
    )
    slot = F.xxhash64("path", stable_ordinals)
    return join_aggregate(blocks_df, sibling_counts_df, ["path"], "left").withColumn(
        "slot", slot
    )


def _find_boilerplate(blocks_df: DataFrame) -> DataFrame:
    """Return the `slot` and `text_hash` of static or rotating content in each layout's articles."""
    count, size, num_articles = map(F.col, ("count", "size", "articles"))
    text_counts_df = checkpoint_and_free_shuffles(
        blocks_df.groupBy("layout", "slot", "may_rotate", "text_hash", "length")
        .agg(F.count_distinct("article").alias("count"))
        .withColumn("size", count * F.col("length"))
    )
    layouts_df = blocks_df.groupBy("layout").agg(
        F.count_distinct("article").alias("articles")
    )
    is_recurring = F.sum(
        F.when(count > 1, size).otherwise(0)
    ) >= RECURRING_SHARE * F.sum(size)
    is_rotating = (
        F.bool_and("may_rotate") & (F.sum(count) >= MIN_ARTICLES) & is_recurring
    )
    slots_df = text_counts_df.groupBy("layout", "slot").agg(
        is_rotating.alias("rotates")
    )
    slots_df = checkpoint_and_free_shuffles(
        join_aggregate(
            slots_df, layouts_df.filter(num_articles >= MIN_ARTICLES), ["layout"]
        )
    )
    text_stats_df = join_aggregate(text_counts_df, slots_df, ["layout", "slot"])
    is_boilerplate = F.col("rotates") | (count > MIN_TEMPLATE_SHARE * num_articles)

    # Skip layouts where most of the text looks like boilerplate: their articles are near-duplicates.
    templated_layouts_df = checkpoint_and_free_shuffles(
        text_stats_df.groupBy("layout")
        .agg(
            (2 * F.sum(F.when(is_boilerplate, size)) < F.sum(size)).alias(
                "has_template"
            )
        )
        .filter("has_template")
    )
    boilerplate_df = join_aggregate(
        text_stats_df.filter(is_boilerplate), templated_layouts_df, ["layout"]
    )
    return checkpoint_and_free_shuffles(boilerplate_df.select("slot", "text_hash"))


def find_article_positions(outlines_df: DataFrame) -> DataFrame:
    """Return each `page` with the `positions` of the text blocks that make up its article."""
    outlines_df = _select_outlines(outlines_df)
    blocks_df = _assign_slots(
        outlines_df.select("page", "layout", "article", F.inline("blocks"))
    )
    boilerplate_df = (
        join_aggregate(blocks_df, _find_boilerplate(blocks_df), ["slot", "text_hash"])
        .groupBy("page")
        .agg(F.collect_list("position").alias("gone"))
    )
    pages_df = outlines_df.select("page", F.col("blocks.position").alias("positions"))
    article_positions = F.array_except(
        "positions", F.coalesce("gone", F.array())
    ).alias("positions")
    return checkpoint_and_free_shuffles(
        pages_df.join(boilerplate_df, "page", "left").select("page", article_positions)
    )
