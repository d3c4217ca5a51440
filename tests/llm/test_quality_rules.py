import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from framewell.llm.quality_rules import (
    apply_quality_rules,
    jensen_shannon_distance,
    learn_profiles,
)
from tests.llm.texts import (
    make_edge_case_rows,
    make_documents_df,
    junk,
    prose,
    with_conflicting_columns,
)

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def compute_reference_counts(text):
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[n : n + 5]) for n in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_word_count = len(
        {
            n + k
            for n, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for k in range(5)
        }
    )
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text),
        len(lines) - len(set(lines)),
        repeated_word_count,
        len(words) < 10 or 100 * repeated_word_count > 20 * len(words),
    )


def compute_reference_js_distance(counts, reference_probs):
    def entropy(probs):
        return -sum(p * math.log2(p) for p in probs if p)

    observed_probs = [count / sum(counts) for count in counts]
    mixture = [(p + q) / 2 for p, q in zip(observed_probs, reference_probs)]
    return math.sqrt(
        max(
            0,
            entropy(mixture) - (entropy(observed_probs) + entropy(reference_probs)) / 2,
        )
    )


@pytest.fixture(scope="module")
def profiles(spark):
    rows = [
        (n, prose(n, 200, lang), lang, "a") for n in range(30) for lang in ("en", "de")
    ]
    return learn_profiles(
        make_documents_df(spark, [*rows, (99, "too few words", "fr", "a")])
    )


def test_profiles_count_all_characters_and_words(spark):
    rows = [
        (1, "b a, A1 b!", None, "s"),
        (2, "b c #é-", None, "s"),
        (3, None, "xx", "s"),
    ]
    (profile,) = learn_profiles(
        make_documents_df(spark, rows), common_words=2, min_words=1
    )
    assert (profile.language, profile.common_words) == ("", ["b", "#é-"])
    assert profile.word_shares == pytest.approx([2 / 7, 1 / 7, 4 / 7])
    assert profile.character_shares == pytest.approx(
        [n / 19 for n in (7, 6, 1, 1, 1, 1, 1, 1)]
    )


def test_jensen_shannon_distance_matches_reference(spark):
    cases = [([2, 2], [0.5, 0.5]), ([5, 0], [0.0, 1.0]), ([1, 0, 6], [0.2, 0.3, 0.5])]
    df = spark.createDataFrame(
        [*cases, ([0, 0], [0.5, 0.5])], "c array<int>, s array<double>"
    )
    actual = [
        d
        for (d,) in df.select(jensen_shannon_distance(F.col("c"), F.col("s"))).collect()
    ]
    assert actual == [
        0,
        1,
        pytest.approx(compute_reference_js_distance(*cases[2])),
        None,
    ]


def test_counts_match_brute_force(spark, profiles):
    repetitive_texts = [
        "a " * 5,
        "a " * 6,
        "a b c d e x a b c d e",
        "a b c d e f y z b c d e f a b c d e",
    ]
    repetitive_texts += [
        f"{prose(1, 20)} {prose(2, n)} {prose(1, 20)}" for n in (159, 160, 3000)
    ]
    rows = make_edge_case_rows() + [
        (500 + n, text, "en", "a") for n, text in enumerate(repetitive_texts)
    ]
    docs = with_conflicting_columns(
        make_documents_df(spark, rows), "n_words", "nearest", "kept"
    )
    actual = apply_quality_rules(docs, profiles).collect()
    expected = Counter(
        (row[0], *compute_reference_counts(row[1] or "")) for row in rows
    )
    assert Counter(row[:7] for row in actual) == expected
    assert not any(row.kept is None or row.kept and row.base_failed for row in actual)


def test_keeps_prose_of_varying_length_and_rejects_junk(spark, profiles):
    texts = [
        prose(n, size) for n, size in enumerate([10, 11, 20, 39, 40, 41, 80, 2000] * 5)
    ]
    texts += [junk(n, size) for n in range(4) for size in (60, 300)]
    actual = (
        apply_quality_rules(make_documents_df(spark, texts), profiles)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.kept for row in actual] == [True] * 40 + [False] * 8


def test_uses_language_profile_or_falls_back_to_nearest(spark, profiles):
    text = prose(1, 400, "de")
    rows = [(n, text, lang, "a") for n, lang in enumerate(["de", None, "fr", "en"])]
    actual = (
        apply_quality_rules(make_documents_df(spark, rows), profiles)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.kept for row in actual] == [True, True, True, False]

    de_profile = next(profile for profile in profiles if profile.language == "de")
    counts = [text.split().count(word) for word in de_profile.common_words]
    expected = compute_reference_js_distance(
        [*counts, 400 - sum(counts)], de_profile.word_shares
    )
    assert [row.word_distance for row in actual[:3]] == [pytest.approx(expected)] * 3


def test_every_language_with_enough_words_uses_its_own_profile(spark):
    rows = [(n, f"a{n} b{n} " * 1000, f"lang{n:03}", "a") for n in range(520)]
    docs = make_documents_df(spark, rows)
    profiles = learn_profiles(docs)
    assert [profile.language for profile in profiles] == [row[2] for row in rows]
    assert {
        row.word_distance for row in apply_quality_rules(docs, profiles).collect()
    } == {0}


def test_low_resource_language_is_exempt_from_common_word_check(spark, profiles):
    # Synthetic language that shares no common words with any profiled language.
    text = " ".join(f"ka{word.lower()}" for word in prose(1, 400).split())
    cases = [(text, "fi"), (text, "en"), (text, None), (text, ""), (junk(1, 400), "fi")]
    rows = [(n, *case, "a") for n, case in enumerate(cases)]
    actual = (
        apply_quality_rules(make_documents_df(spark, rows), profiles)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.kept for row in actual] == [True, False, False, False, False]


def test_short_texts_are_exempt_from_distance_thresholds(spark, profiles):
    uppercase_text = " ".join("ABCDEFGHIJKL")
    (row,) = apply_quality_rules(
        make_documents_df(spark, [uppercase_text]), profiles
    ).collect()
    assert row.kept and row.character_distance > 0.5


def test_only_base_rule_applies_without_profiles(spark, no_documents):
    assert learn_profiles(no_documents) == []
    assert apply_quality_rules(no_documents, []).collect() == []
    result_df = apply_quality_rules(
        make_documents_df(spark, [junk(1), "short"]), []
    ).orderBy("doc_id")
    assert [(r.kept, r.word_distance) for r in result_df.collect()] == [
        (True, None),
        (False, None),
    ]


def test_physical_plan_has_no_python_udf_or_shuffle(spark, profiles):
    docs = spark.range(3).selectExpr(
        "id AS doc_id", "string(id) AS text", "'en' AS lang"
    )
    plan = (
        apply_quality_rules(docs, profiles)
        .filter("kept")
        ._jdf.queryExecution()
        .executedPlan()
    )
    assert not re.search("Python|Arrow|Exchange", plan.toString())
