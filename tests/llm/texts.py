"""Synthetic test documents. All text is artificial, and the insults are invented words."""

import random
from collections import Counter

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, source string"

INSULTS = ("zorkhead", "blatherskunk", "grubnik", "snarfwit")

_COMMON_WORDS = {
    "en": "the of and to a in is that it for as with was on by at".split(),
    "de": "der die und in den von zu das mit sich des auf für ist im dem".split(),
}
_SYLLABLES = {
    "en": "th er on an re he in ed nd ha at en es ing tion ly".split(),
    "de": "en er ch ein ung ge be sch keit lich ver au ie ö ü ß".split(),
}

# Edge cases: null and empty text, whitespace variants, combining marks and non-Latin scripts.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two  WORDS",
    "it's 42 o'clock... we'll see!!! (x86_64) #1 $5, a.b,c",
    "no\u00a0break\u2003em\u0085next line\x1cfile\x00null",
    "e\u0301 É İstanbul ΟΔΟΣ J\u030c ǅ ß ÿ×÷",
    "漢字とかな、한글。 😀👍🏽 \U00031350",
    "<|endoftext|> x<|startoftext|>. <|ENDOFTEXT|>",
    "a\r\nb\r\na\r\n\r\n\n \na",
    "w" * 3000,
]


def prose(seed, words=120, lang="en"):
    """Generate random sentences of synthetic words, with a few sentences per line."""
    rng = random.Random(seed)

    def generate_word():
        if rng.random() < 0.4:
            return rng.choice(_COMMON_WORDS[lang])
        return "".join(rng.choices(_SYLLABLES[lang], k=rng.randint(2, 4)))

    sentences = []
    while words > 0:
        sentence_length = min(words, rng.randint(5, 14))
        ending = rng.choice([". ", ". ", ".\n"])
        sentences.append(
            " ".join(generate_word() for _ in range(sentence_length)).capitalize()
            + ending
        )
        words -= sentence_length
    return "".join(sentences).strip()


def junk(seed, words=120):
    """Generate low-quality text by corrupting prose in one of four ways, chosen by the seed."""
    tokens = prose(seed, words).split()
    return [
        " | ".join(word for word in tokens if len(word) > 4),
        " ".join(f"{word.upper()}!!" for word in tokens),
        " ".join(word + "#$%&*"[n % 5] * 3 for n, word in enumerate(tokens)),
        " ".join([tokens[0]] * words),
    ][seed % 4]


def insulting(seed, words=120):
    """Generate prose with three synthetic insults inserted at random positions."""
    rng = random.Random(seed)
    tokens = prose(seed, words).split(" ")
    for _ in range(3):
        tokens.insert(rng.randrange(len(tokens)), rng.choice(INSULTS))
    return " ".join(tokens)


def make_edge_case_rows():
    """Build rows covering edge-case texts, a very long text, nulls in each column and duplicates."""
    rows = [(n, text, "en", f"site{n % 3}") for n, text in enumerate(EDGE_CASE_TEXTS)]
    return [
        *rows,
        (100, prose(1, 30_000), "en", "site0"),
        (None, prose(2), "en", "site1"),
        (None, prose(3), None, None),
        (None, None, None, None),
        *[(101, prose(4), "en", "site2")] * 3,
        (101, prose(5, lang="de"), "de", "site2"),
        (-7, prose(4), "en", "site0"),
    ]


def make_documents_df(spark, rows):
    """Create a DataFrame from (doc_id, text, lang, source) tuples, or texts keyed by index."""
    records = [
        row if isinstance(row, tuple) else (n, row, "en", "a")
        for n, row in enumerate(rows)
    ]
    return spark.createDataFrame(
        spark.sparkContext.parallelize(records, 2), DOCUMENTS_SCHEMA
    )


def with_conflicting_columns(docs, *extra_names):
    """Add columns whose names collide with the operators' intermediate columns."""
    default_names = (
        "row",
        "identity",
        "count",
        "number",
        "hash",
        "site",
        "word",
        "position",
        "odd.name",
    )
    return docs.selectExpr(
        "*", *(f"'mine' AS `{name}`" for name in (*default_names, *extra_names))
    )


def collect_row_counts(df):
    """Count occurrences of each row for order-independent comparison."""
    return Counter(map(tuple, df.collect()))
