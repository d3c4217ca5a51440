"""Article extraction from web pages, using wrappers inferred from each host's pages.

Pages are tokenised map-side, which drops scripts and styles, and only the compressed tokens are
shuffled. Each host's pages are hash-partitioned into cohorts of bounded size. Each cohort infers
its own wrapper from all of its pages, so a large host is processed as many small groups.
Cohorts only locate the articles. Template text is identified from counts over the whole host, and
the remaining text is extracted in a second scan to avoid storing a copy of it.
"""

import json
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from framewell.llm.articles import OUTLINE_SCHEMA, outline_articles
from framewell.llm.html_tokens import texts, tokenize
from framewell.llm.rows import checkpoint_and_free_shuffles, join_decisions
from framewell.llm.templates import find_article_positions
from framewell.llm.wrappers import Term, infer_wrapper
from framewell.operators.batches import split_batches_by_size

_HOST_PATTERN = r"^\s*(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)"

# A page whose compressed tokens exceed this size counts as several pages when sizing cohorts.
_PAGE_BYTES = 256 << 10

_BATCH_BYTES = 4 << 20


def _extract_host(url_col: str) -> Column:
    return F.coalesce(
        F.lower(F.regexp_extract(url_col, _HOST_PATTERN, 1)), F.lit("")
    ).alias("host")


def _tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace `html` with compressed `tokens` and deduplicate each batch, counting `copies`."""
    compress = zstandard.ZstdCompressor(level=1).compress
    for batch in batches:
        keys = list(zip(batch["page_id"].to_pylist(), batch["row_hash"].to_pylist()))
        key_counts, row_indices = Counter(keys), list(
            dict(zip(keys, range(len(keys)))).values()
        )
        pages = (
            tokenize(batch["html"][i].as_py().decode(errors="replace"))
            for i in row_indices
        )
        tokens = [
            compress(json.dumps(page, ensure_ascii=False).encode()) for page in pages
        ]
        yield (
            batch.drop_columns("html")
            .take(pa.array(row_indices, pa.int32()))
            .append_column("tokens", pa.array(tokens, pa.binary()))
            .append_column("copies", pa.array(key_counts.values(), pa.int32()))
        )


def _tokenize_pages(pages: DataFrame) -> DataFrame:
    """Tokenise pages and add a `page` key of two hashes, to avoid collisions in large crawls."""
    keyed_df = pages.select(
        F.col("page_id").alias("page_id"),
        F.col("url").alias("url"),
        F.xxhash64("page_id", "url", F.isnull("url"), "html").alias("row_hash"),
        F.coalesce("html", F.lit("")).cast("binary").alias("html"),
    )
    schema = (
        keyed_df.drop("html").schema.add("tokens", "binary").add("copies", "integer")
    )
    page_key = F.struct("row_hash", F.xxhash64("url", "tokens").alias("token_hash"))
    return (
        keyed_df.mapInArrow(_tokenize_batches, schema)
        .withColumn("page", page_key)
        .drop("row_hash")
    )


def _group_into_cohorts(pages: DataFrame, cohort_pages: int) -> GroupedData:
    large_hosts_df = checkpoint_and_free_shuffles(
        pages.groupBy(_extract_host("url"))
        .agg(F.ceil(F.count("*") / cohort_pages).alias("cohorts"))
        .where(F.col("cohorts") > 1)
    )
    weight = F.ceil(F.octet_length("tokens") / _PAGE_BYTES)
    return (
        _tokenize_pages(pages)
        .select("page", "tokens", "copies", _extract_host("url"))
        .join(large_hosts_df, "host", "left")
        .withColumn(
            "cohort", F.pmod("page.row_hash", weight * F.coalesce("cohorts", F.lit(1)))
        )
        .drop("cohorts")
        .groupBy("host", "cohort")
    )


def _infer_cohort_wrapper(cohort: pa.Table) -> tuple[Term, list[int]]:
    """Infer a wrapper from a cohort's distinct pages and return it with each row's page index."""
    tokens = cohort["tokens"].to_pylist()
    index_by_page = {page: index for index, page in enumerate(sorted(set(tokens)))}
    decompress = zstandard.ZstdDecompressor().decompress
    wrapper = infer_wrapper([json.loads(decompress(page)) for page in index_by_page])
    return wrapper, [index_by_page[page] for page in tokens]


def _build_page_outlines(pages: DataFrame, cohort_pages: int) -> DataFrame:
    """Build the candidate article outlines for each distinct `page`."""
    schema = StructType.fromDDL(
        f"page struct<row_hash bigint, token_hash bigint>, {OUTLINE_SCHEMA}"
    )
    arrow_schema = to_arrow_schema(schema)

    def build_outlines(cohort: pa.Table) -> pa.Table:
        wrapper, page_indices = _infer_cohort_wrapper(cohort)
        outlines = outline_articles(cohort["host"][0].as_py(), wrapper)
        keys = (tuple(page.values()) for page in cohort["page"].to_pylist())
        index_by_key = dict(zip(keys, page_indices))
        rows = [
            {"page": key, **outline}
            for key, i in index_by_key.items()
            for outline in outlines[i]
        ]
        return pa.Table.from_pylist(rows, arrow_schema)

    return checkpoint_and_free_shuffles(
        _group_into_cohorts(pages, cohort_pages).applyInArrow(build_outlines, schema)
    )


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace `tokens` with the concatenated `text` of the blocks at the given `positions`."""
    decompress = zstandard.ZstdDecompressor().decompress
    for batch in split_batches_by_size(batches, "tokens", _BATCH_BYTES):
        articles = []
        for tokens, positions in zip(
            batch["tokens"].to_pylist(), batch["positions"].to_pylist()
        ):
            blocks = list(texts(json.loads(decompress(tokens))))
            articles.append("\n\n".join(blocks[position] for position in positions))
        passthrough = batch.drop_columns(["tokens", "positions"])
        yield passthrough.append_column("text", pa.array(articles, pa.string()))


def _describe_cohort(cohort: pa.Table) -> pa.Table:
    summary = cohort.select(["host", "cohort"])[:1]
    summary = summary.append_column("pages", [[sum(cohort["copies"].to_pylist())]])
    return summary.append_column("wrapper", [[str(_infer_cohort_wrapper(cohort)[0])]])


def infer_wrappers(pages: DataFrame, cohort_pages: int = 64) -> DataFrame:
    """Return the inferred `wrapper` and the number of `pages` for each `host` and `cohort`.

    `<label>...</>` is an element, `#text` is a text slot, quoted text is a constant, `(...)?` is
    optional and `(...)+` is repeated.
    """
    schema = "host string, cohort bigint, pages bigint, wrapper string"
    return _group_into_cohorts(pages, cohort_pages).applyInArrow(
        _describe_cohort, schema
    )


def extract_articles(pages: DataFrame, cohort_pages: int = 64) -> DataFrame:
    """Return `page_id`, `url`, the main `text` of each page's full `html`, and its `n_chars`.

    Menus, headers, footers, sidebars, notices, ads, forms and reader comments are removed.
    Character entities are decoded, whitespace within a block is collapsed, and blocks are separated
    by a blank line. Malformed markup is repaired roughly as a browser would. A page with null or
    empty HTML, or with no article, produces an empty string. Pages with no host in their URL are
    grouped as one host. Each input row produces one output row, including duplicates and rows with
    a null id. `pages` is scanned more than once, so it must be deterministic.

    Args:
        cohort_pages: Approximate maximum number of a host's pages that share one wrapper. A page
            with more than about 1 MB of text counts as several, which bounds task memory. Template
            detection always covers the whole host, even for a single-page cohort.
    """
    id_type = pages.select("page_id").dtypes[0][1]
    positions_df = find_article_positions(_build_page_outlines(pages, cohort_pages))
    return (
        join_decisions(_tokenize_pages(pages), positions_df, ["page"], "left")
        .select("page_id", "url", "copies", "tokens", "positions")
        .mapInArrow(_read, f"page_id {id_type}, url string, copies int, text string")
        .select("*", F.explode(F.sequence(F.lit(1), "copies")))
        .select(
            "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars")
        )
    )
