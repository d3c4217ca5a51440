"""Validate the plans on the sample corpus against SQL, plain Python or held-out labels."""

import re
import zlib
from collections import Counter
from hashlib import sha256
from html import unescape

import numpy as np
import pyarrow.parquet as pq
import pytest

from framewell.llm import equivalents, plans
from tests.compare import assert_same_rows, run_duckdb_query
from tests.llm.test_simhash import compute_reference_groups
from tests.llm.texts import collect_row_counts


@pytest.fixture(scope="module")
def column(sample_snapshot):
    """Return a function that reads a table column into a dict keyed by row id."""

    def read_column(table_name, column_name):
        table = pq.read_table(f"{sample_snapshot}/{table_name}.parquet")
        return dict(zip(table[0].to_pylist(), table[column_name].to_pylist()))

    return read_column


@pytest.fixture(scope="module")
def encoded(column, library_tokenizer):
    texts = column("documents", "text")
    encodings = library_tokenizer.encode_batch_fast(
        list(texts.values()), add_special_tokens=False
    )
    return {doc_id: encoding.ids for doc_id, encoding in zip(texts, encodings)}


def compute_holdout_accuracy(predictions, labels):
    holdout_ids = [doc_id for doc_id in labels if zlib.crc32(b"%d" % doc_id) % 5 == 0]
    return np.mean([predictions[doc_id] == labels[doc_id] for doc_id in holdout_ids])


@pytest.mark.parametrize(
    ("plan", "statement"),
    [
        (plans.nearest_sign_codes, equivalents.NEAREST_SIGN_CODES_SQL),
        (plans.texts_without_boilerplate, equivalents.TEXTS_WITHOUT_BOILERPLATE_SQL),
    ],
    ids=["search", "boilerplate"],
)
def test_plan_matches_sql(spark, sample_snapshot, plan, statement):
    expected = run_duckdb_query(sample_snapshot, statement, ["documents", "embeddings"])
    assert_same_rows(plan(spark, sample_snapshot).toArrow(), expected)


def test_shards_are_balanced_and_contain_all_documents(spark, sample_snapshot, column):
    rows = plans.shuffled_shards(spark, sample_snapshot).collect()
    texts = {
        doc_id: text.encode() for doc_id, text in column("documents", "text").items()
    }
    assert sorted(row.slot * 24 + row.shard for row in rows) == list(range(len(texts)))
    assert {row[:3] for row in rows} == {
        (n, len(t) + 8, zlib.crc32(t)) for n, t in texts.items()
    }


def test_packing_overhead_is_at_most_one_percent(spark, sample_snapshot, encoded):
    rows = plans.packed_pieces(spark, sample_snapshot).collect()
    for row in rows:
        ids = [*encoded[row.doc_id], 1][row.start : row.start + 4096]
        assert (row.length, row.ids_crc32) == (
            len(ids),
            zlib.crc32(np.array(ids, "<u4")),
        )
    total_tokens = sum(len(ids) + 1 for ids in encoded.values())
    assert sum(row.length for row in rows) == total_tokens
    assert len({row.sequence_id for row in rows}) <= 1.01 * total_tokens / 4096


def test_digests_match_reference_tokenizer(
    spark, sample_snapshot, encoded, library_tokenizer
):
    def compute_digests(ids):
        texts = " ".join(map(str, ids)), library_tokenizer.decode(
            ids, skip_special_tokens=False
        )
        return (sha256(text.encode()).hexdigest() for text in texts)

    expected = Counter(
        (doc_id, len(ids), *compute_digests(ids)) for doc_id, ids in encoded.items()
    )
    assert (
        collect_row_counts(plans.encoded_and_decoded(spark, sample_snapshot))
        == expected
    )


def test_near_duplicates_match_brute_force(spark, sample_snapshot, column):
    groups = compute_reference_groups(list(column("documents", "text").items()))
    expected = Counter(
        (doc_id, f"{fp:016x}", group_id) for doc_id, fp, _, group_id in groups
    )
    assert collect_row_counts(plans.near_duplicates(spark, sample_snapshot)) == expected


def test_extracted_text_matches_article_element(spark, sample_snapshot, column):
    def extract_article(html):
        blocks = re.split(
            r"<[^>]*>", re.search(r"(?s)<article>(.*)</article>", html)[1]
        )
        return "\n\n".join(
            filter(None, (" ".join(unescape(block).split()) for block in blocks))
        )

    actual = (
        plans.page_articles(spark, sample_snapshot).select("page_id", "text").collect()
    )
    assert dict(actual) == {
        n: extract_article(html) for n, html in column("pages", "html").items()
    }


@pytest.mark.parametrize(
    ("plan", "verdict", "label"),
    [
        (plans.toxicity_scores, "predicted", "toxic"),
        (plans.quality_scores, "kept", "quality"),
        (plans.quality_verdicts, "kept", "quality"),
    ],
)
def test_predictions_match_held_out_labels(
    spark, sample_snapshot, column, plan, verdict, label
):
    predictions = dict(plan(spark, sample_snapshot).select("doc_id", verdict).collect())
    assert predictions.keys() == column("documents", "text").keys()
    assert compute_holdout_accuracy(predictions, column("labels", label)) >= 0.95
