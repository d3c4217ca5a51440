"""Pipeline that turns a corpus of raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the corpus directory, whose
labelled documents are used to train the classifiers. All stages except the last preserve their
input columns. Null, empty and duplicate rows are handled as documented by each stage's operator,
and empty input produces empty output.

When run as a script, this also assembles the sequences and writes them as shuffled shards.
"""

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from framewell.llm import corpus
from framewell.llm.line_dedup import remove_boilerplate
from framewell.llm.packing import assemble_sequences, chunk_documents, pack_pieces
from framewell.llm.quality_classifier import drop_low_quality
from framewell.llm.rows import checkpoint_and_free_shuffles
from framewell.llm.sharding import assign_shards, write_shards
from framewell.llm.simhash import drop_near_duplicates
from framewell.llm.toxicity import drop_toxic
from framewell.session import session_builder
from framewell.sources.scratch import (
    materialize,
    create_scratch_folder,
    short_lived_scratch,
)


def keep_good_documents(
    spark: SparkSession, docs: DataFrame, corpus_dir: str
) -> DataFrame:
    """Drop documents rejected by the quality classifier. Null text is scored as empty."""
    return drop_low_quality(
        docs, corpus.train_quality_model(spark, corpus_dir), corpus.SITE_LEVELS
    )


def keep_harmless_documents(
    spark: SparkSession, docs: DataFrame, corpus_dir: str
) -> DataFrame:
    """Drop documents classified as toxic. Documents with null or empty text are kept."""
    return drop_toxic(docs, corpus.train_toxicity_tagger(spark, corpus_dir))


def strip_boilerplate(
    spark: SparkSession, docs: DataFrame, corpus_dir: str
) -> DataFrame:
    """Remove lines shared by many sources and recompute `n_chars`.

    If an entire article is duplicated across many sources, one copy keeps its text and the others
    become empty. No rows are dropped, and null text stays null.
    """
    cleaned = remove_boilerplate(
        docs, "source", corpus.BOILERPLATE_MIN_SITES, keep_originals=True
    )
    return cleaned.withColumn("n_chars", F.length("text").cast("bigint"))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, corpus_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster. Texts with no words form one cluster."""
    return drop_near_duplicates(docs, corpus.SHINGLE_WORDS, corpus.MAX_HAMMING_DISTANCE)


def pack_sequences(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Return document chunks with their ids and packed positions. Null text is treated as empty."""
    chunks = chunk_documents(docs, corpus.SEQUENCE_TOKENS, corpus.END_OF_DOCUMENT)
    return pack_pieces(
        chunks.withColumn("ids_crc32", F.crc32("ids")), corpus.SEQUENCE_TOKENS
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("toxicity", keep_harmless_documents),
    ("line_dedup", strip_boilerplate),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Run all stages on the corpus, each reading the previous stage's Parquet checkpoint.

    Checkpoints are written to the shared checkpoint directory, and all but the last are cleaned
    up at the end.
    """
    *filter_stages, (_, packing_stage) = STAGES
    docs = corpus.read_table(spark, corpus_dir, "documents")
    result_dir = create_scratch_folder(spark)
    with short_lived_scratch():
        for _, stage in filter_stages:
            docs = checkpoint_and_free_shuffles(stage(spark, docs, corpus_dir))
        return materialize(packing_stage(spark, docs, corpus_dir), result_dir)


def main(argv: Sequence[str] | None = None) -> None:
    """Prepare a corpus for training."""
    parser = ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "corpus", help="the folder of documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the shards of sequences")
    parser.add_argument(
        "--shards", type=int, default=corpus.NUM_SHARDS, help="default: %(default)s"
    )
    parser.add_argument("--seed", type=int, default=0, help="picks the shuffle")
    args = parser.parse_args(argv)
    chunks = run(session_builder().getOrCreate(), args.corpus)
    sequences = checkpoint_and_free_shuffles(assemble_sequences(chunks))
    write_shards(assign_shards(sequences, args.shards, args.seed), args.output)


if __name__ == "__main__":
    main()
