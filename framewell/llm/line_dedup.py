"""Remove boilerplate lines shared across many sites, such as cookie notices and licence footers.

Boilerplate is detected by the number of distinct sites a line appears on, so one site repeating a
line a million times does not make it boilerplate. Each task builds one HyperLogLog sketch of sites
per line, and the sketches are merged in the aggregation. An exact distinct count is computed only
for lines whose estimate is too close to the threshold to be reliable.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from framewell.llm.rows import (
    checkpoint_and_free_shuffles,
    document_key,
    join_decisions,
    let,
    unnest_columns,
    nest_columns,
)
from framewell.operators.skew import join_aggregate

_WHITESPACE_CHARS = " \t\x0b\x0c\r"

# An estimate is trusted once it is this many standard errors away from the threshold.
_STANDARD_ERRORS = 8


def _explode_lines(docs: DataFrame, site: Column | str) -> DataFrame:
    """Return one row per non-blank line: document key, `position`, site hash and line hash."""
    site_hash = F.when(F.isnotnull(site), F.xxhash64(site)).alias("site_hash")
    line = F.btrim("line", F.lit(_WHITESPACE_CHARS))
    return checkpoint_and_free_shuffles(
        docs.select(document_key(), site_hash, F.split("text", "\n").alias("lines"))
        .select(
            "identity",
            "site_hash",
            F.posexplode_outer("lines").alias("position", "line"),
        )
        .filter(line != "")
        .select(
            "identity", "position", "site_hash", F.xxhash64(line).alias("line_hash")
        )
    )


def _find_cross_site_lines(
    occurrences: DataFrame, min_sites: int, precision: int
) -> DataFrame:
    line_sites = occurrences.select("line_hash", "site_hash").dropna()
    error_margin = 1 + _STANDARD_ERRORS * 1.04 / 2 ** (precision / 2) * min_sites
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg("site_hash", precision)).alias(
        "sites"
    )
    candidates = checkpoint_and_free_shuffles(
        line_sites.groupBy("line_hash")
        .agg(estimate)
        .filter(F.col("sites") >= min_sites - error_margin)
    )
    is_above_margin = F.col("sites") > min_sites + error_margin
    exact_counts = (
        line_sites.join(candidates.filter(~is_above_margin), "line_hash", "left_semi")
        .groupBy("line_hash")
        .agg(
            F.count_distinct("site_hash").alias("sites"), F.lit(True).alias("is_exact")
        )
        .filter(F.col("sites") >= min_sites)
    )
    return (
        candidates.filter(is_above_margin)
        .withColumn("is_exact", F.lit(False))
        .unionByName(exact_counts)
    )


def _select_canonical_docs(occurrences: DataFrame, boilerplate: DataFrame) -> DataFrame:
    """Select one canonical `identity` per line among documents that contain only boilerplate."""
    flagged_lines = occurrences.join(
        boilerplate.select("line_hash", "sites"), "line_hash", "left"
    )
    is_boilerplate = F.isnotnull("sites")
    boilerplate_only_docs = (
        flagged_lines.groupBy("identity")
        .agg(
            F.bool_and(is_boilerplate).alias("is_copy"), F.max("position").alias("last")
        )
        .filter("is_copy")
    )
    sort_key = F.struct(-F.col("last"), F.isnull("identity.doc_id"), "identity")
    return checkpoint_and_free_shuffles(
        join_aggregate(
            flagged_lines.filter(is_boilerplate), boilerplate_only_docs, ["identity"]
        )
        .groupBy("line_hash")
        .agg(F.min(sort_key)["identity"].alias("identity"))
    )


def find_boilerplate(
    docs: DataFrame,
    site: Column | str = "source",
    min_sites: int = 10,
    *,
    precision: int = 12,
) -> DataFrame:
    """Return `line_hash`, `sites` and `is_exact` for lines found on at least `min_sites` sites.

    The hash is `xxhash64` of the trimmed line. See `remove_boilerplate` for the arguments.
    """
    return _find_cross_site_lines(_explode_lines(docs, site), min_sites, precision)


def remove_boilerplate(
    docs: DataFrame,
    site: Column | str = "source",
    min_sites: int = 10,
    *,
    keep_originals: bool = False,
    report: str | None = None,
    precision: int = 12,
) -> DataFrame:
    """Remove lines that appear on at least `min_sites` distinct sites from `text`.

    Preserves all rows, including duplicates, and all columns. Lines are split on line feeds,
    trimmed and compared by a 64-bit hash. Blank lines are kept. A null text stays null, and a text
    that loses all its lines becomes empty. A row with a null site does not contribute to site
    counts, but is still cleaned.

    Args:
        site: Column or expression that identifies a document's site.
        keep_originals: Preserve a copy of articles syndicated across many sites, which would
            otherwise be removed entirely. Among the documents that would lose every line, each
            line is kept in the one with the most lines, with ties broken by smallest id (nulls
            last). Duplicates of that row keep it too.
        report: Name of a column to add with the sorted, zero-based positions of removed lines.
        precision: Log2 of the number of sketch registers. Lower values need more exact counting.
    """
    occurrences = _explode_lines(docs, site)
    boilerplate = checkpoint_and_free_shuffles(
        _find_cross_site_lines(occurrences, min_sites, precision)
    )
    lines_to_remove = occurrences.join(boilerplate, "line_hash", "left_semi")
    if keep_originals:
        lines_to_remove = lines_to_remove.join(
            _select_canonical_docs(occurrences, boilerplate),
            ["line_hash", "identity"],
            "anti",
        )
    removals = checkpoint_and_free_shuffles(
        lines_to_remove.groupBy("identity").agg(
            F.sort_array(F.collect_set("position")).alias("removed")
        )
    )

    def rebuild_text(lines: Column) -> Column:
        retained_positions = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), "removed"
        )
        return F.array_join(
            F.transform(retained_positions, lambda position: lines[position]), "\n"
        )

    text = F.col("row.text")
    return unnest_columns(
        join_decisions(
            nest_columns(docs, document_key()), removals, ["identity"], "left"
        ),
        text=F.when(F.isnull("removed"), text).otherwise(
            let(F.split(text, "\n"), rebuild_text)
        ),
        **({report: F.coalesce("removed", F.array())} if report else {}),
    )
