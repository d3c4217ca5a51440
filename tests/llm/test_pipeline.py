from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from framewell.llm.rows import checkpoint_and_free_shuffles
from tests.llm.texts import make_documents_df, insulting, junk, prose

COPYRIGHT_NOTICE = "All rights reserved by the owner of this site."


def make_document_text(n):
    """Return the text for document `n`.

    Below id 330, one in ten texts is low quality, one in ten is toxic, and some are duplicates.
    The remaining documents share one text that is syndicated to all sites.
    """
    if n >= 330:
        return prose(52)
    text = {0: junk(n // 10), 1: insulting(n)}.get(n % 10) or prose(n % 300)
    return f"{text}\n{COPYRIGHT_NOTICE}" if n % 7 == 0 else text


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    docs = make_documents_df(
        spark, [(n, make_document_text(n), "en", f"site{n % 13}") for n in range(350)]
    )
    docs = docs.withColumn("n_chars", F.length("text").cast("bigint"))
    docs.write.parquet(str(corpus_dir / "documents.parquet"))
    label_exprs = [
        "id AS doc_id",
        "int(id % 10 != 0) AS quality",
        "int(id % 10 = 1) AS toxic",
    ]
    spark.range(250).selectExpr(*label_exprs).write.parquet(
        str(corpus_dir / "labels.parquet")
    )
    return str(corpus_dir)


def test_shards_contain_only_clean_deduplicated_documents(
    spark, corpus, tmp_path, library_tokenizer
):
    corpus_pipeline.main([corpus, str(tmp_path / "shards"), "--shards", "3"])
    sequences = spark.read.parquet(str(tmp_path / "shards")).collect()
    packed_docs = Counter(
        (n, *ids)
        for row in sequences
        for n, ids in zip(
            row.doc_ids, np.split(np.frombuffer(row.ids, "<u4"), row.offsets[1:])
        )
    )

    # The emptied copies of the syndicated text form one near-duplicate group, so one is retained.
    assert packed_docs.pop((330, 1)) == 1
    assert packed_docs == Counter(
        (n, *library_tokenizer.encode(prose(n)).ids, 1)
        for n in range(300)
        if n % 10 > 1
    )
    assert max(len(row.ids) for row in sequences) <= 4 * 4096
    assert {row.shard for row in sequences} == {0, 1, 2}


def test_all_stages_handle_edge_case_rows(spark, corpus, awkward):
    docs = input_df = awkward.withColumn("n_chars", F.lit(None).cast("bigint"))
    *filter_stages, (_, packing_stage) = corpus_pipeline.STAGES
    for _, stage in filter_stages:
        docs = checkpoint_and_free_shuffles(stage(spark, docs, corpus))
        assert docs.dtypes == input_df.dtypes
    filtered_rows = docs.collect()
    assert all(
        row.n_chars == len(row.text) for row in filtered_rows if row.text is not None
    )
    assert {100, -7} <= {row.doc_id for row in filtered_rows}
    first_chunks = packing_stage(spark, docs, corpus).filter("piece = 0").collect()
    assert Counter(row.doc_id for row in first_chunks) == Counter(
        row.doc_id for row in filtered_rows
    )


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES).values())
def test_empty_input_returns_no_rows(spark, corpus, no_documents, stage):
    assert stage(spark, no_documents, corpus).collect() == []
