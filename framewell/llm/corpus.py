"""Table readers, settings and model training for corpus preparation.

A corpus is a directory with the Parquet tables `documents`, `labels`, `pages` and `embeddings`.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from framewell.llm.quality_classifier import QualityModel, fit_quality_model
from framewell.llm.toxicity import ToxicityTagger, fit_toxicity_tagger
from framewell.session import configure

NUM_SHARDS = 24
SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 1
BOILERPLATE_MIN_SITES = 10
SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 2

# Documents have no URL, so `source` is used as the host and `lang` as the site section.
SITE_LEVELS = ("source", "lang")


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read `{corpus_dir}/{name}.parquet`, which may be a file or a directory."""
    return configure(spark).read.parquet(f"{corpus_dir}/{name}.parquet")


def is_held_out() -> Column:
    """Return a predicate for the 20% of documents held out from training, by `doc_id` hash."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def _read_training_tables(
    spark: SparkSession, corpus_dir: str
) -> tuple[DataFrame, DataFrame]:
    labels = read_table(spark, corpus_dir, "labels").filter(~is_held_out())
    return read_table(spark, corpus_dir, "documents"), labels


def train_quality_model(spark: SparkSession, corpus_dir: str) -> QualityModel:
    """Train the quality model on the corpus labels, excluding the holdout set."""
    return fit_quality_model(*_read_training_tables(spark, corpus_dir))


def train_toxicity_tagger(spark: SparkSession, corpus_dir: str) -> ToxicityTagger:
    """Train the toxicity tagger on the corpus labels, excluding the holdout set."""
    return fit_toxicity_tagger(*_read_training_tables(spark, corpus_dir))
