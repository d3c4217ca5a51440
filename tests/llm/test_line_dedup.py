from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from framewell.llm.line_dedup import find_boilerplate, remove_boilerplate
from tests.llm.texts import (
    make_edge_case_rows,
    collect_row_counts,
    make_documents_df,
    with_conflicting_columns,
)


def brute_force_line_dedup(rows, min_sites):
    sites_by_line = defaultdict(set)
    for _, text, _, site in rows:
        for line in (text or "").split("\n"):
            sites_by_line[line.encode().strip()] |= {site} - {None}
    sites_by_line[b""] = set()

    def clean_text(text):
        lines = text.split("\n")
        return "\n".join(
            line
            for line in lines
            if len(sites_by_line[line.encode().strip()]) < min_sites
        )

    return Counter(
        (doc_id, text and clean_text(text), *rest) for doc_id, text, *rest in rows
    )


def test_removes_lines_by_distinct_site_count_not_frequency(spark):
    rows = [
        (1, "Accept cookies\nfirst story\n\nOur motto", "en", "a"),
        (2, "second story\n  Accept cookies\r\nOur motto\nAccept cookies", "en", "b"),
        (3, "Accept cookies", "en", "c"),
        (4, "Our motto\nAccept cookies\naccept cookies", "en", None),
        *[(n, "Our motto", "en", "a") for n in range(5, 50)],
    ]
    cleaned_df = remove_boilerplate(
        make_documents_df(spark, rows), min_sites=3, report="gone"
    )
    assert [(row.text, row.gone) for row in cleaned_df.orderBy("doc_id").take(5)] == [
        ("first story\n\nOur motto", [0]),
        ("second story\nOur motto", [1, 3]),
        ("", [0]),
        ("Our motto\naccept cookies", [1]),
        ("Our motto", []),
    ]


def test_site_counts_near_threshold_are_exact(spark):
    site_counts = [3, 400, *range(990, 1010), 6000]
    docs = spark.range(1).select(F.explode(F.lit(site_counts)).alias("doc_id"))
    docs = docs.selectExpr(
        "doc_id", "string(doc_id) AS text", "explode(sequence(1, doc_id)) AS s"
    )
    actual = find_boilerplate(
        docs.repartition(4), "s", min_sites=1000, precision=9
    ).collect()
    assert sorted(row.sites for row in actual if row.is_exact) == list(
        range(1000, 1010)
    )
    assert [abs(row.sites - 6000) < 900 for row in actual if not row.is_exact] == [True]


def test_edge_cases_match_brute_force_and_preserve_schema(awkward, as_if_large):
    cleaned_df = remove_boilerplate(awkward, min_sites=2)
    assert cleaned_df.dtypes == awkward.dtypes
    expected = brute_force_line_dedup(make_edge_case_rows(), 2)
    assert (
        collect_row_counts(cleaned_df.select("doc_id", "text", "lang", "source"))
        == expected
    )
    assert expected != Counter(make_edge_case_rows())


def test_keeps_most_complete_copy_of_syndicated_article(spark, as_if_large):
    article = "Headline\n\nfirst part\nsecond part"
    rows = [
        (1, "Headline\n\nfirst part", "en", "a"),
        (None, article, "en", "b"),
        (7, article, "en", "c"),
        *[(5, article, "en", None)] * 2,
        (2, f"{article}\nOur view\nAccept cookies", "en", "d"),
        (3, "one story\nAccept cookies", "en", "a"),
        (4, "another story\nAccept cookies", "en", "b"),
        (8, None, "en", "a"),
        (9, " \n", "en", "a"),
    ]
    docs = with_conflicting_columns(
        make_documents_df(spark, rows), "sites", "last", "is_copy"
    )
    cleaned_df = remove_boilerplate(docs, min_sites=3, keep_originals=True)
    assert cleaned_df.dtypes == docs.dtypes
    assert collect_row_counts(cleaned_df.select("doc_id", "text")) == Counter(
        [(1, ""), (None, ""), (7, ""), (5, article), (5, article), (2, "\nOur view")]
        + [(3, "one story"), (4, "another story"), (8, None), (9, " \n")]
    )


@pytest.mark.parametrize("keep_originals", [False, True])
def test_empty_input_returns_no_rows(no_documents, keep_originals):
    assert (
        remove_boilerplate(no_documents, keep_originals=keep_originals).collect() == []
    )
