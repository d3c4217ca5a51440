import re
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from framewell.llm.chain import compute_marginals
from framewell.llm.learning import sample_stratified
from framewell.llm.token_labels import label_tokens
from framewell.llm.tokens import Tokens
from framewell.llm.toxicity import drop_toxic, fit_toxicity_tagger, score_toxicity
from tests.llm.texts import (
    INSULTS,
    make_edge_case_rows,
    collect_row_counts,
    make_documents_df,
    insulting,
    prose,
)

LABELS_SCHEMA = "doc_id bigint, toxic int"


def make_mixed_texts(start_seed, count):
    seeds = range(start_seed, start_seed + count)
    return [(prose if n % 5 else insulting)(n, 20 + n * 37 % 200) for n in seeds]


@pytest.fixture(scope="module")
def tagger(spark):
    labels = [(n, int(n % 5 == 0)) for n in range(300)] + [
        (7, None),
        (None, 1),
        (10**6, 1),
    ]
    docs = make_documents_df(spark, make_mixed_texts(0, 300))
    return fit_toxicity_tagger(docs, spark.createDataFrame(labels, LABELS_SCHEMA))


@pytest.mark.parametrize("size", [1, 2, 3, 7, 12])
def test_marginals_match_brute_force_enumeration(size):
    rng = np.random.default_rng(size)
    log_odds, coupling = rng.normal(0, 3, (2, size))
    coupling[::5] = 0
    tags = np.array(list(product([0, 1], repeat=size)))
    pairs = tags * np.pad(tags, [(0, 0), (1, 0)])[:, :-1]
    weights = np.exp(tags @ log_odds + pairs @ coupling)
    unary, pairwise = compute_marginals(log_odds, coupling)
    assert unary == pytest.approx(weights @ tags / weights.sum())
    assert pairwise == pytest.approx(weights @ pairs / weights.sum())


def test_long_sequences_are_numerically_stable_and_independent():
    log_odds = np.random.default_rng(0).normal(0, 20, 50_000)
    coupling = np.full(50_000, 5.0)
    coupling[[0, 30_000]] = 0
    expected = compute_marginals(log_odds[30_000:], coupling[30_000:])[0]
    assert np.allclose(compute_marginals(log_odds, coupling)[0][30_000:], expected)


def test_token_offsets_are_in_code_points():
    texts = ["Ça—va? “Über”😀x\u00a01", None, "", "漢字、ça"]
    tokens = Tokens.of(pa.array(texts, pa.string()).cast(pa.binary()))
    offsets = tokens.offsets(np.arange(len(tokens.kinds)))
    substrings = [
        texts[text_index][start:end]
        for text_index, (start, end) in zip(tokens.texts, offsets)
    ]
    assert substrings == ["Ça", "va", "Über", "x", "1", "漢字", "ça"]
    assert tokens.words.take(tokens.kinds).to_pylist() == [
        word.lower() for word in substrings
    ]


def test_benign_tokens_in_duplicated_toxic_text_are_not_flagged():
    texts = make_mixed_texts(0, 300) + [f"{insulting(999)} copy {n}" for n in range(25)]
    tokens = Tokens.of(pa.array([text.encode() for text in texts]))
    is_toxic = np.array([n % 5 == 0 or n >= 300 for n in range(len(texts))])
    flagged_words = tokens.words.take(tokens.kinds[label_tokens(tokens, is_toxic)])
    assert set(flagged_words.to_pylist()) == set(INSULTS)


def test_flags_rare_insult_in_toxic_texts_without_common_insults():
    # The rare insult is a synthetic word.
    texts = make_mixed_texts(0, 500) + [
        f"{prose(n, 40)} quaxdolt" for n in range(900, 904)
    ]
    tokens = Tokens.of(pa.array([text.encode() for text in texts]))
    is_toxic = np.array([n % 5 == 0 or n >= 500 for n in range(len(texts))])
    flagged_words = tokens.words.take(tokens.kinds[label_tokens(tokens, is_toxic)])
    assert set(flagged_words.to_pylist()) == {*INSULTS, "quaxdolt"}


def test_predicts_labels_and_spans_for_held_out_texts(spark, tagger):
    texts = [
        *make_mixed_texts(1000, 200),
        f"{prose(1, 20_000)} Ünï {insulting(2).upper()}",
    ]
    for row in score_toxicity(make_documents_df(spark, texts), tagger).collect():
        text = texts[row.doc_id].lower()
        assert (row.score >= 0.5) == (row.doc_id % 5 == 0)
        span_text = " ".join(text[span.start : span.end] for span in row.spans)
        assert span_text.split() == re.findall("|".join(INSULTS), text)


def test_learns_context_dependent_toxicity_from_labelled_spans(spark):
    phrase, rows, labels = "grubnik face", [], []
    for n in range(200):
        prefix = f"{prose(n, 15)} face {prose(-n, 15)} "
        rows.append(prefix + (phrase if n % 2 else "") + f" {prose(n + 500, 15)}")
        labels.append(
            (n, n % 2, [(len(prefix), len(prefix + phrase))] if n % 2 else None)
        )
    labels = spark.createDataFrame(
        labels, f"{LABELS_SCHEMA}, marked array<struct<start int, end int>>"
    )
    tagger = fit_toxicity_tagger(make_documents_df(spark, rows), labels, spans="marked")
    text = "a kind face and a grubnik face here"
    (row,) = score_toxicity(make_documents_df(spark, [text]), tagger).collect()
    assert [text[start:end] for start, end in row.spans] == [phrase]


def test_edge_case_rows_are_scored_and_retained(spark, awkward, tagger, as_if_large):
    scored = score_toxicity(awkward, tagger).collect()
    assert len(scored) == len(make_edge_case_rows())
    assert all(0 <= row.score < 0.5 and row.spans == [] for row in scored)
    mixed_df = awkward.unionByName(
        make_documents_df(spark, [insulting(1)]), allowMissingColumns=True
    )
    assert collect_row_counts(drop_toxic(mixed_df, tagger)) == collect_row_counts(
        awkward
    )


@pytest.mark.parametrize("labels", [[], [(0, 0)], [(1, 1)], [(2, 1), (0, 0)]])
def test_tagger_with_insufficient_labels_flags_nothing(spark, labels):
    docs = make_documents_df(spark, [prose(1), insulting(2), None])
    empty_tagger = fit_toxicity_tagger(
        docs, spark.createDataFrame(labels, LABELS_SCHEMA)
    )
    assert drop_toxic(docs, empty_tagger).count() == 3


@pytest.mark.parametrize(
    ("max_rows", "max_bytes", "count"), [(30, 10**4, 30), (90, 1250, 12)]
)
def test_stratified_sample_limits_rows_and_bytes_per_class(
    spark, max_rows, max_bytes, count
):
    text_expr = "rpad(string(id), if(id < 200, 20000, 100), '.') AS text"
    docs = spark.range(600).selectExpr("id % 200 AS doc_id", text_expr)
    labels = spark.range(200).selectExpr("id AS doc_id", "id % 4 = 0 AS toxic")
    sample = sample_stratified(docs, labels, "toxic", max_rows, max_bytes)
    sizes = collect_row_counts(sample.selectExpr("toxic", "length(example)"))
    assert sizes == {(False, 100): count, (True, 100): count}


def test_empty_input_returns_no_rows(no_documents, tagger):
    assert score_toxicity(no_documents, tagger).collect() == []
