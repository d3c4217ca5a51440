import os
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from framewell.llm import bpe
from framewell.llm.tokenizer import WordEncoder, read_tokenizer
from tests.llm.texts import (
    make_edge_case_rows,
    collect_row_counts,
    make_documents_df,
    with_conflicting_columns,
)

TEXTS = st.text() | st.text("abEsSté'ßÿÀ×.,!)|<>1 \n\u0301\xa0") | st.text("aah ")


@pytest.fixture(scope="module")
def encoder():
    return WordEncoder(read_tokenizer())


@settings(max_examples=150, deadline=None)
@given(texts=st.lists(TEXTS))
def test_word_encoder_matches_reference_tokenizer(encoder, library_tokenizer, texts):
    packed_ids = encoder.encode(
        pa.array([text.encode() for text in texts], pa.binary())
    ).to_pylist()
    expected = [
        library_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert [np.frombuffer(ids, "<u4").tolist() for ids in packed_ids] == expected


def test_rejects_tokenizer_that_preserves_whitespace():
    with pytest.raises(ValueError):
        read_tokenizer(str(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")))


def test_word_table_has_one_row_per_distinct_word(spark):
    words_df = bpe.build_word_table(
        make_documents_df(spark, ["the cat, the hat.", "the\tcat...", None])
    )
    counts = {row.word.decode(): row["count"] for row in words_df.collect()}
    assert counts == {"the": 3, "cat": 2, "hat": 1, ",": 1, ".": 1, "...": 1}


@pytest.mark.parametrize("frequent_words", [0, 30, 100_000])
def test_encode_matches_reference_tokenizer(
    awkward, library_tokenizer, set_conf, frequent_words
):
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", 97)
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    encoded = bpe.encode(awkward, frequent_words=frequent_words).collect()
    assert Counter((row.doc_id, *row.ids) for row in encoded) == Counter(
        (doc_id, *library_tokenizer.encode(text or "", add_special_tokens=False).ids)
        for doc_id, text, *_ in make_edge_case_rows()
    )


def test_decode_matches_reference_and_preserves_other_columns(
    spark, library_tokenizer, as_if_large
):
    id_lists = [
        None,
        [],
        [320],
        [320],
        [49407, 3306, 10**6, 585],
        [10**6],
        list(range(1000, 1100)),
    ]
    df = spark.createDataFrame([(ids,) for ids in id_lists], "ids array<int>").coalesce(
        2
    )
    expected_texts = [
        library_tokenizer.decode(ids or [], skip_special_tokens=False)
        for ids in id_lists
    ]
    assert collect_row_counts(bpe.decode(df)) == Counter(
        (text,) for text in expected_texts
    )

    wide_df = with_conflicting_columns(df, "id", "piece", "text")
    passthrough_values = ["mine"] * (len(wide_df.columns) - 2)
    assert collect_row_counts(bpe.decode(wide_df)) == Counter(
        (*passthrough_values, text) for text in expected_texts
    )


def test_decode_does_not_shuffle(spark):
    plan = bpe.decode(
        spark.range(9).selectExpr("array(int(id)) AS ids")
    )._jdf.queryExecution()
    assert "Exchange hashpartitioning" not in plan.executedPlan().toString()


def test_empty_input_returns_no_rows(no_documents):
    assert bpe.decode(bpe.encode(no_documents)).collect() == []
