"""Helpers for building small test corpora with synthetic languages, injected duplicates and malformed texts."""

from collections import Counter

from pyspark.sql import functions as F

from tests.support import table

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, source string"

SYLLABLES = {
    "aa": ["ka", "lo", "mi", "nu", "pa", "ro", "ki", "wa", "ho", "li"],
    "bb": ["sch", "ung", "ber", "ein", "tz", "ö", "ge", "st", "keit", "ver"],
    "cc": ["жи", "ва", "но", "ст", "ре", "ль", "ко", "ду", "мы", "ше"],
}

# Column names that the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMN_NAMES = (
    "row doc id size cut seen span slice rank draw total before stratum fraction deleted line node group leader "
    "rows kept best found label tokens value _lane _lanes vector block task a.b"
).split()


def words(rng, count, lang="aa"):
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(count)
    ]


def random_sentence(rng, lang="aa", max_words=14):
    return " ".join(
        words(rng, rng.randint(1, max_words), lang)
    ).capitalize() + rng.choice("...!?")


def random_prose(rng, num_sentences, lang="aa"):
    return "".join(
        random_sentence(rng, lang) + rng.choice([" ", " ", "\n"])
        for _ in range(num_sentences)
    ).rstrip()


def replace_random_words(rng, text, num_edits):
    """Return the text with ``num_edits`` randomly chosen words replaced."""
    tokens = text.split()
    for index in rng.sample(range(len(tokens)), num_edits):
        tokens[index] = f"edit{rng.randrange(10**9)}"
    return " ".join(tokens)


def numbered(texts):
    return list(enumerate(texts))


def make_edge_case_rows(rng, first_id=1_000):
    """Return (id, text) rows with null, empty, blank and very long texts, a duplicate row, a reused ID and null IDs."""
    duplicate_row = (first_id + 4, random_prose(rng, 12))
    return [
        (first_id, None),
        (first_id + 1, ""),
        (first_id + 2, " \n\t\n"),
        (first_id + 3, random_prose(rng, 14_000)),
        duplicate_row,
        duplicate_row,
        (first_id + 4, random_prose(rng, 9)),
        (None, random_prose(rng, 10)),
        (None, None),
        (first_id + 5, "\x00 🌊 é\r\n"),
    ]


def make_texts_df(spark, rows):
    return with_conflicting_columns(table(spark, "doc_id bigint, text string", rows))


def with_conflicting_columns(df):
    extra_columns = [F.lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES]
    return df.select(
        "*", *extra_columns, F.create_map(F.lit(1), F.lit(2)).alias("tags")
    )


def fields(df, *columns):
    """Return the given columns as a multiset, after asserting that all other conflicting columns are unchanged."""
    rows = df.toArrow().to_pylist()
    assert all(
        row[name] == name
        for row in rows
        for name in CONFLICTING_COLUMN_NAMES
        if name not in columns
    )
    return Counter(tuple(row[name] for name in columns) for row in rows)
