"""Entry points that run each operator on a full corpus table, given `(spark, corpus)`.

Large outputs, such as token ids, are returned as checksums so that runs are easy to compare.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from framewell.llm import bpe
from framewell.llm.corpus import (
    BOILERPLATE_MIN_SITES,
    END_OF_DOCUMENT,
    MAX_HAMMING_DISTANCE,
    SEQUENCE_TOKENS,
    NUM_SHARDS,
    SHINGLE_WORDS,
    SITE_LEVELS,
    is_held_out,
    train_quality_model,
    read_table,
    train_toxicity_tagger,
)
from framewell.llm.hamming_search import find_nearest_codes, sign_code
from framewell.llm.html_extraction import extract_articles
from framewell.llm.line_dedup import remove_boilerplate
from framewell.llm.packing import chunk_documents, pack_pieces
from framewell.llm.quality_classifier import classify_quality
from framewell.llm.quality_rules import apply_quality_rules, learn_profiles
from framewell.llm.sharding import assign_shards
from framewell.llm.simhash import near_duplicate_groups
from framewell.llm.toxicity import score_toxicity


def shuffled_shards(spark: SparkSession, corpus: str) -> DataFrame:
    """Shuffle documents into shards with equal row counts. `size` includes 8 bytes for the id."""
    docs = read_table(spark, corpus, "documents").select("doc_id", "text")
    text = F.coalesce("text", F.lit(""))
    return assign_shards(docs, NUM_SHARDS).select(
        "doc_id",
        (F.octet_length(text).cast("bigint") + 8).alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def nearest_sign_codes(spark: SparkSession, corpus: str) -> DataFrame:
    """Find the 10 nearest neighbours of every 20th embedding by sign-code Hamming distance."""
    codes = read_table(spark, corpus, "embeddings").select(
        F.col("vec_id").alias("id"), sign_code(F.col("embedding")).alias("code")
    )
    return find_nearest_codes(codes.filter(F.col("id") % 20 == 0), codes, k=10)


def packed_pieces(spark: SparkSession, corpus: str) -> DataFrame:
    """Return the training sequence and offset assigned to each piece of each document."""
    pieces = chunk_documents(
        read_table(spark, corpus, "documents"), SEQUENCE_TOKENS, END_OF_DOCUMENT
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def toxicity_scores(spark: SparkSession, corpus: str) -> DataFrame:
    """Score each document for toxicity and return the toxic spans."""
    scored = score_toxicity(
        read_table(spark, corpus, "documents"), train_toxicity_tagger(spark, corpus)
    )
    return scored.select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        "toxic_tokens",
        "spans",
    )


def texts_without_boilerplate(spark: SparkSession, corpus: str) -> DataFrame:
    """Remove boilerplate lines shared across many sources from each document."""
    docs = read_table(spark, corpus, "documents").select("doc_id", "text", "source")
    return remove_boilerplate(
        docs, "source", BOILERPLATE_MIN_SITES, report="removed"
    ).select(
        "doc_id", "text", F.size("removed").cast("bigint").alias("n_removed_lines")
    )


def quality_verdicts(spark: SparkSession, corpus: str) -> DataFrame:
    """Apply the quality rules using language profiles learned from the same corpus."""
    docs = read_table(spark, corpus, "documents")
    return apply_quality_rules(docs, learn_profiles(docs))


def page_articles(spark: SparkSession, corpus: str) -> DataFrame:
    """Extract the article from each web page."""
    return extract_articles(read_table(spark, corpus, "pages"))


def encoded_and_decoded(spark: SparkSession, corpus: str) -> DataFrame:
    """Round-trip each document through BPE, with digests of the token ids and decoded text."""
    encoded = bpe.encode(read_table(spark, corpus, "documents")).select(
        "*",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
    )
    return (
        bpe.decode(encoded)
        .withColumn("decoded_sha256", F.sha2("text", 256))
        .drop("text")
    )


def near_duplicates(spark: SparkSession, corpus: str) -> DataFrame:
    """Return each document's fingerprint and the smallest id in its near-duplicate group."""
    docs = read_table(spark, corpus, "documents")
    groups = near_duplicate_groups(docs, SHINGLE_WORDS, MAX_HAMMING_DISTANCE)
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def quality_scores(spark: SparkSession, corpus: str) -> DataFrame:
    """Score each document's quality from its text and its site prior."""
    docs = read_table(spark, corpus, "documents")
    return classify_quality(docs, train_quality_model(spark, corpus), SITE_LEVELS)
