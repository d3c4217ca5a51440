from dataclasses import dataclass

import pytest
from pyspark.sql import functions as F

from framewell.llm.learning import sample_labelled
from framewell.llm.quality_classifier import (
    classify_quality,
    drop_low_quality,
    fit_quality_model,
    url_levels,
)
from tests.llm.texts import (
    make_edge_case_rows,
    collect_row_counts,
    make_documents_df,
    junk,
    prose,
)

LABELS_SCHEMA = "doc_id bigint, quality int"
LEVELS = ["source", "lang"]


@dataclass
class StubLogOddsModel:
    """Stub model that parses the log odds from the first word of the text."""

    good_share: float = 0.5

    def log_odds(self, text):
        return F.split(text, " ")[0].cast("double")


def make_mixed_texts(start, count):
    seeds = range(start, start + count)
    return [(prose if n % 5 else junk)(n, 30 + n * 37 % 400) for n in seeds]


@pytest.fixture(scope="module")
def model(spark):
    labels = [(n, int(n % 5 > 0)) for n in range(300)] + [
        (7, None),
        (None, 0),
        (10**6, 0),
    ]
    docs = make_documents_df(spark, make_mixed_texts(0, 300))
    return fit_quality_model(docs, spark.createDataFrame(labels, LABELS_SCHEMA))


def test_classifies_held_out_texts_accurately(spark, model):
    scored_rows = classify_quality(
        make_documents_df(spark, make_mixed_texts(1000, 200)), model, LEVELS
    ).collect()
    assert sum(row.kept == (row.doc_id % 5 > 0) for row in scored_rows) >= 198


def test_applies_site_priors_and_shrinks_sparse_sites_toward_parent_level(spark):
    site_specs = [("good", "a", 4, 60), ("bad", "a", -4, 60), ("sparse", "a", -4, 1)]
    site_specs += [("mixed", "news", 4, 30), ("mixed", "tags", -4, 30)]
    rows = [
        (None, f"{log_odds} {host} {path} {n}", path, host)
        for host, path, log_odds, count in site_specs
        for n in range(count)
    ]
    rows += [(None, "-4 one text, copied", "a", "copies")] * 60
    site_keys = [(host, path) for host, path, *_ in site_specs]
    site_keys += [
        ("copies", "a"),
        ("good", "new"),
        ("good", None),
        ("new", "a"),
        (None, "a"),
    ]
    rows += [(n, f"0 {n}", path, host) for n, (host, path) in enumerate(site_keys)]
    rows += [(100, "9 clearly good", "a", "bad")]

    scored_df = classify_quality(
        make_documents_df(spark, rows), StubLogOddsModel(), LEVELS
    ).dropna()
    *neutral_rows, high_confidence_row = scored_df.orderBy("doc_id").collect()
    scores = {site_key: row.score for site_key, row in zip(site_keys, neutral_rows)}
    assert (
        scores["good", "a"]
        > scores["good", "new"]
        == pytest.approx(scores["good", None])
    )
    assert min(scores["good", None], scores["mixed", "news"]) > 0.9
    assert max(scores["bad", "a"], scores["mixed", "tags"]) < 0.1
    assert 0.1 < scores["sparse", "a"] == pytest.approx(scores["copies", "a"])
    assert (
        scores["sparse", "a"] < scores["new", "a"] == pytest.approx(scores[None, "a"])
    )
    assert scores["new", "a"] == pytest.approx(0.5, abs=0.02)
    assert high_confidence_row.kept


def test_sites_differing_only_by_sampling_noise_share_prior(spark):
    rows = [(n, f"{4 if n % 3 else -4} {n}", "a", f"site{n % 20}") for n in range(400)]
    priors_df = classify_quality(
        make_documents_df(spark, rows), StubLogOddsModel(), LEVELS
    ).select("site_prior")
    assert [prior for (prior,) in priors_df.collect()] == [
        pytest.approx(0.66, abs=0.01)
    ] * 400


def test_edge_case_rows_are_scored_and_filtered_consistently(
    awkward, model, as_if_large
):
    scored_rows = classify_quality(awkward, model, LEVELS).collect()
    assert len(scored_rows) == len(make_edge_case_rows()) and all(
        0 <= row.score <= 1 for row in scored_rows
    )
    filtered_df = drop_low_quality(awkward, model, LEVELS)
    assert filtered_df.dtypes == awkward.dtypes and collect_row_counts(
        filtered_df
    ) <= collect_row_counts(awkward)
    expected_ids = sorted(str(row.doc_id) for row in scored_rows if row.kept)
    assert sorted(str(row.doc_id) for row in filtered_df.collect()) == expected_ids
    assert expected_ids.count("101") >= 3 and "100" in expected_ids


def test_keeps_all_documents_without_training_labels(spark, no_documents):
    untrained_model = fit_quality_model(
        no_documents, spark.createDataFrame([], LABELS_SCHEMA)
    )
    assert (
        drop_low_quality(
            make_documents_df(spark, [junk(1), None]), untrained_model, LEVELS
        ).count()
        == 2
    )
    assert classify_quality(no_documents, untrained_model, LEVELS).collect() == []


def test_samples_are_bounded_and_deterministic(spark):
    docs = spark.range(500).selectExpr("id % 250 AS doc_id", "string(id) AS text")
    labels = spark.range(250).selectExpr("id AS doc_id", "1 AS quality")
    sample = collect_row_counts(sample_labelled(docs, labels, 40))
    assert len(sample) == 40 and sample == collect_row_counts(
        sample_labelled(docs.repartition(3), labels, 40)
    )


def test_url_levels_returns_host_and_first_directory(spark):
    urls = [
        "https://News.Example.org:8/sport/a/b?x=1",
        "http://example.org/page",
        "no url",
        None,
    ]
    levels_df = spark.createDataFrame([(u,) for u in urls], "u string").select(
        url_levels(F.col("u"))
    )
    expected = [
        ("news.example.org", "sport"),
        ("example.org", ""),
        (None, None),
        (None, None),
    ]
    assert levels_df.collect() == expected
