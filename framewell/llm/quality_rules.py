"""Quality rules that measure how far a text deviates from typical text in its language.

Each text is summarized by two histograms: one of character classes and one of the language's most
common words. Each is compared with the language profile using the Jensen-Shannon distance, which
ranges from 0 to 1. All rules are row-level Spark expressions and need no shuffle or Python UDF.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from framewell.llm.rows import checkpoint_and_free_shuffles, let

_LOWERCASE_OR_SPACE_PATTERN = r"[a-z \p{Ll}\p{Lo}\p{Lm}\p{M}\x09-\x0D]+"
_CHARACTER_CLASS_PATTERNS = {
    "capitals": r"\p{Lu}\p{Lt}",
    "digits": r"\p{N}",
    "pauses": ".,;:",
    "exclamations": "!?",
    "symbols": "#*$%&|<>",
}

# Whitespace is counted once per word, regardless of its length.
CHARACTER_CLASSES = (
    "white_space",
    "small_letters",
    *_CHARACTER_CLASS_PATTERNS,
    "others",
)

_WINDOW_WORDS = 5

# Sampling noise alone gives a histogram of n items a squared distance of up to about this / n.
_SAMPLING_NOISE_MARGIN = 4.0

_PROFILES_SCHEMA = "array<struct<character_shares array<double>, word_shares array<double>, hashes array<bigint>>>"


@dataclass(frozen=True)
class LanguageProfile:
    """Relative frequencies of `CHARACTER_CLASSES`, and of common words followed by all others."""

    language: str
    character_shares: list[float]
    common_words: list[str]
    word_shares: list[float]


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for rejecting a text.

    Attributes:
        min_words: Minimum word count to pass the base rule.
        max_repeat_percent: Maximum percentage of words in repeated 5-grams to pass the base rule.
        character_distance: Maximum character distance between a long text and its profile.
        word_distance: Maximum word distance between a long text and its profile.
        guard_characters: Minimum character count for the character distance check to apply.
        guard_words: Minimum word count for the word distance check to apply.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    character_distance: float = 0.27
    word_distance: float = 0.3
    guard_characters: int = 80
    guard_words: int = 25


def _split_on_whitespace(text: Column | str) -> Column:
    """Split on each whitespace character. Spark can split on a plain space without a regex."""
    return F.split(F.regexp_replace(text, r"[\x09-\x0D]", " "), " ")


def _array_sum(values: Column, data_type: str = "bigint") -> Column:
    return F.aggregate(values, F.lit(0).cast(data_type), lambda acc, x: acc + x)


def _count_character_classes(
    n_words: Column, word_chars: Column, non_lowercase: Column
) -> list[Column]:
    """Count each of the `CHARACTER_CLASSES`, scanning only the few non-lowercase characters."""
    patterns = [f"[^{chars}]+" for chars in _CHARACTER_CLASS_PATTERNS.values()]
    patterns.append(f"[{''.join(_CHARACTER_CLASS_PATTERNS.values())}]+")
    counts = (
        F.length(F.regexp_replace(non_lowercase, pattern, "")) for pattern in patterns
    )
    return [n_words, word_chars - F.length(non_lowercase), *counts]


def _count_common_words(hashes: Column, profile: Column, vocab_size: int) -> Column:
    """Count how often each of a profile's `vocab_size` common words occurs in a text."""
    filtered_arrays = (
        F.array_remove(hashes, F.get(profile["hashes"], i)) for i in range(vocab_size)
    )
    return F.array(
        *(F.size(hashes) - F.size(remaining) for remaining in filtered_arrays)
    )


def _count_duplicate_lines(text: Column) -> Column:
    return let(
        F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")),
        lambda lines: F.size(lines) - F.size(F.array_distinct(lines)),
    )


def _word_ngrams(hashes: Column) -> Column:
    count = F.greatest(F.size(hashes) - _WINDOW_WORDS + 1, F.lit(0))
    return F.arrays_zip(*(F.slice(hashes, 1 + i, count) for i in range(_WINDOW_WORDS)))


def _count_repeated_words(sorted_ngrams: Column) -> Column:
    """Count the words covered by duplicate n-grams, which are adjacent in the sorted input."""

    def is_duplicate(ngram: Column, i: Column) -> Column:
        prev_ngram = F.get(sorted_ngrams, i - 1)
        next_ngram = F.get(sorted_ngrams, i + 1)
        return (prev_ngram["hash"] == ngram["hash"]) | (
            next_ngram["hash"] == ngram["hash"]
        )

    def count_covered_words(starts: Column) -> Column:
        def count_non_overlapping_words(start: Column, i: Column) -> Column:
            return F.least(F.get(starts, i + 1) - start, F.lit(_WINDOW_WORDS))

        return _array_sum(F.transform(starts, count_non_overlapping_words))

    return F.zeroifnull(
        let(
            F.sort_array(F.filter(sorted_ngrams, is_duplicate)["start"]),
            count_covered_words,
        )
    )


def jensen_shannon_distance(counts: Column, expected_shares: Column) -> Column:
    """Compute a histogram's distance from an expected distribution, or null if it is empty."""

    def compute_divergence(observed: Column, total: Column) -> Column:
        def compute_term(count: Column, q: Column) -> Column:
            p = count / total
            return sum(
                F.when(x > 0, x * F.log2(2 * x / (p + q))).otherwise(0.0)
                for x in (p, q)
            )

        divergence = (
            _array_sum(F.zip_with(observed, expected_shares, compute_term), "double")
            / 2
        )
        return F.when(total > 0, F.greatest(divergence, F.lit(0.0)))

    return F.sqrt(
        let(
            counts,
            lambda observed: let(
                _array_sum(observed), lambda total: compute_divergence(observed, total)
            ),
        )
    )


def _word_distribution_distance(
    counts: Column, n_words: Column, profile: Column
) -> Column:
    histogram = let(
        counts, lambda common: F.concat(common, F.array(n_words - _array_sum(common)))
    )
    return jensen_shannon_distance(histogram, profile["word_shares"])


def learn_profiles(
    docs: DataFrame,
    language: str = "lang",
    *,
    common_words: int = 24,
    min_words: int = 2_000,
) -> list[LanguageProfile]:
    """Build one profile of character and word frequencies per language from all documents.

    Pass the corpus itself if it is mostly clean, or a trusted reference corpus otherwise. Null
    languages are grouped under "". Every language with at least `min_words` words gets a profile,
    with no cap on the number of languages. Ties in word frequency are broken alphabetically.
    """
    language_name = F.coalesce(F.col(language).cast("string"), F.lit("")).alias("name")
    vocabulary = checkpoint_and_free_shuffles(
        docs.select(
            language_name, F.explode(_split_on_whitespace("text")).alias("word")
        )
        .filter(F.col("word") != "")
        .groupBy("name", "word")
        .count()
    )
    count = F.col("count")
    non_lowercase = F.regexp_replace("word", _LOWERCASE_OR_SPACE_PATTERN, "").alias(
        "marked"
    )
    class_counts = _count_character_classes(F.lit(1), F.col("length"), F.col("marked"))
    language_stats = (
        vocabulary.groupBy("name", F.length("word").alias("length"), non_lowercase)
        .agg(F.sum(count).alias("count"))
        .groupBy("name")
        .agg(
            F.sum(count).alias("words"),
            F.array(*(F.sum(count * n) for n in class_counts)),
        )
        .filter(F.col("words") >= min_words)
        .orderBy(F.desc("words"), "name")
        .collect()
    )
    rank = F.row_number().over(
        Window.partitionBy("name").orderBy(F.desc("count"), "word")
    )
    top_words_by_language = dict(
        vocabulary.filter(F.col("name").isin([row.name for row in language_stats]))
        .withColumn("rank", rank)
        .filter(F.col("rank") <= common_words)
        .groupBy("name")
        .agg(F.sort_array(F.collect_list(F.struct("rank", "word", "count"))))
        .collect()
    )

    profiles = []
    for language_name, n_words, char_counts in language_stats:
        _, top_words, word_counts = zip(*top_words_by_language[language_name])
        character_shares = [count / sum(char_counts) for count in char_counts]
        word_shares = [
            count / n_words for count in (*word_counts, n_words - sum(word_counts))
        ]
        profiles.append(
            LanguageProfile(
                language_name, character_shares, list(top_words), word_shares
            )
        )
    return profiles


def _profiles_to_literal(
    profiles: Sequence[LanguageProfile], vocab_size: int
) -> Column:
    """Build a literal of the profiles, with words padded to `vocab_size` and hashed as in Spark."""

    def serialize_profile(profile: LanguageProfile) -> dict:
        n_padding = vocab_size - len(profile.common_words)
        hashes = (
            xxh64_intdigest(w.encode(), 42)
            for w in [""] * n_padding + profile.common_words
        )
        return {
            "character_shares": profile.character_shares,
            "word_shares": [0.0] * n_padding + profile.word_shares,
            "hashes": [(value + 2**63) % 2**64 - 2**63 for value in hashes],
        }

    return F.from_json(
        F.lit(json.dumps(list(map(serialize_profile, profiles)))), _PROFILES_SCHEMA
    )


def _compute_text_metrics(
    docs: DataFrame, profiles: Sequence[LanguageProfile], language: str
) -> DataFrame:
    """Compute text metrics in steps so each array is built once, mostly by generated code."""
    text, hashes, ngram_hashes, profile = map(
        F.col, ("text", "hashes", "windows", "profile")
    )
    vocab_size = max((len(profile.common_words) for profile in profiles), default=1)
    profiles_literal = _profiles_to_literal(profiles, vocab_size)

    def compute_profile_distance(candidate: Column, i: Column) -> Column:
        counts = _count_common_words(hashes, candidate, vocab_size)
        return F.struct(
            _word_distribution_distance(counts, F.size(hashes), candidate),
            i.alias("number"),
        )

    language_names = F.array(*(F.lit(profile.language) for profile in profiles)).cast(
        "array<string>"
    )
    language_index = (
        F.nullifzero(F.array_position(language_names, F.col("name"))).cast("int") - 1
    )
    nearest_index = F.array_min(
        F.transform(profiles_literal, compute_profile_distance)
    )["number"]
    indexed_ngrams = F.transform(
        ngram_hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("start"))
    )
    char_counts = _count_character_classes(
        F.size(hashes), F.col("word_chars"), F.col("marked")
    )
    steps = {
        "parts": F.transform(_split_on_whitespace(text), lambda word: F.xxhash64(word)),
        "word_chars": F.length(text) - F.size("parts") + 1,
        "hashes": F.array_remove("parts", F.xxhash64(F.lit(""))),
        "zipped": _word_ngrams(hashes),
        "windows": F.when(
            F.size("zipped") > 1, F.transform("zipped", lambda ngram: F.xxhash64(ngram))
        ),
        "placed": F.when(
            F.size(F.array_distinct(ngram_hashes)) < F.size(ngram_hashes),
            indexed_ngrams,
        ),
        "ordered": F.sort_array("placed"),
        "marked": F.regexp_replace(text, _LOWERCASE_OR_SPACE_PATTERN, ""),
        "characters": F.array(*char_counts),
        "profile": F.get(profiles_literal, F.coalesce(language_index, nearest_index)),
        "common": _count_common_words(hashes, profile, vocab_size),
    }
    rows = docs.select(
        "doc_id",
        F.col(language).cast("string").alias("name"),
        F.coalesce(text, F.lit("")).alias("text"),
    )
    for name, expr in steps.items():
        rows = rows.withColumn(name, expr)

    counts = {
        "n_words": F.size(hashes),
        "word_chars": F.col("word_chars"),
        "n_symbols": F.col("characters")[CHARACTER_CLASSES.index("symbols")],
        "n_dup_lines": _count_duplicate_lines(text),
        "n_repeat_words": _count_repeated_words(F.col("ordered")),
    }
    metrics = F.struct(
        *(count.cast("bigint").alias(name) for name, count in counts.items()),
        jensen_shannon_distance(F.col("characters"), profile["character_shares"]).alias(
            "by_class"
        ),
        _word_distribution_distance(F.col("common"), F.size(hashes), profile).alias(
            "by_word"
        ),
        ((F.coalesce("name", F.lit("")) != "") & F.isnull(language_index)).alias(
            "lacks_profile"
        ),
    )

    # A generator blocks predicate pushdown into the steps above, which would recompute them.
    return rows.select("doc_id", F.inline(F.array(metrics)))


def _exceeds_distance_limit(
    distance: Column, limit: float, sample_size: Column, min_sample_size: int
) -> Column:
    return (sample_size >= min_sample_size) & (
        (distance**2 - limit**2) * sample_size > _SAMPLING_NOISE_MARGIN
    )


def apply_quality_rules(
    docs: DataFrame,
    profiles: Sequence[LanguageProfile],
    language: str = "lang",
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Compute quality metrics on each full text and flag whether it is `kept`.

    Words are split on ASCII whitespace. Returns, for every row, including duplicates:

    - `doc_id`, `n_words`, `word_chars` (code points in words) and `n_symbols` (`#*$%&|<>`);
    - `n_dup_lines`: non-blank lines that duplicate an earlier line;
    - `n_repeat_words`: words in 5-grams that occur more than once, compared by a 64-bit hash;
    - `base_failed`: too few words, or too many repeated words;
    - `kept`: the base rule passes and neither distance exceeds its threshold;
    - `character_distance` and `word_distance` from the language profile.

    A text whose language has no profile falls back to the nearest profile by word distance. If
    such a text has a language label, the word distance check is skipped, since it is not expected
    to use another language's words. Null text is treated as empty and fails the base rule.
    Distances are null, and never cause rejection, if there is nothing to count or no profiles.
    """
    n_words, char_distance, word_distance = map(
        F.col, ("n_words", "by_class", "by_word")
    )
    n_chars = F.col("word_chars") + n_words
    is_repetitive = (
        100 * F.col("n_repeat_words") > thresholds.max_repeat_percent * n_words
    )
    base_failed = (n_words < thresholds.min_words) | is_repetitive
    is_char_outlier = _exceeds_distance_limit(
        char_distance,
        thresholds.character_distance,
        n_chars,
        thresholds.guard_characters,
    )
    is_word_outlier = _exceeds_distance_limit(
        word_distance, thresholds.word_distance, n_words, thresholds.guard_words
    )
    is_word_outlier &= ~F.col("lacks_profile")
    return _compute_text_metrics(docs, profiles, language).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        base_failed.alias("base_failed"),
        (
            ~base_failed & ~F.coalesce(is_char_outlier | is_word_outlier, F.lit(False))
        ).alias("kept"),
        char_distance.alias("character_distance"),
        word_distance.alias("word_distance"),
    )
