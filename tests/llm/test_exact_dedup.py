"""Tests exact deduplication against a reference that groups by text, including fingerprint collisions."""

import random
from collections import Counter, defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st

from sluiceway.llm.exact_dedup import (
    PolynomialHash,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from sluiceway.llm.frames import BROADCAST_ROWS_SETTING
from sluiceway.session import session_settings
from tests.llm.corpus import (
    fields,
    numbered,
    make_edge_case_rows,
    random_prose,
    make_texts_df,
)

REPORT_COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


def make_corpus():
    rng = random.Random(4)
    edge_case_rows = make_edge_case_rows(rng)
    longest_text = max((text or "" for _, text in edge_case_rows), key=len)
    texts = ["Same text"] * 150 + [
        "sAME TEXT",
        "Élan Vital",
        "élan vital",
        "ÉLAN vital",
        longest_text.upper(),
        longest_text[:-1] + "#",
    ]
    return numbered(texts + [random_prose(rng, 3) for _ in range(50)]) + edge_case_rows


def reference_groups(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[(text or "").encode().lower()].append((doc_id, text))
    return [
        sorted(group, key=lambda row: -1 if row[0] is None else row[0])
        for group in groups.values()
    ]


def reference_report(rows):
    groups = reference_groups(rows)
    return Counter(
        (row[0], group[-1][0], len(group), row == group[-1])
        for group in groups
        for row in group
    )


@settings(deadline=None, database=None)
@given(st.binary(max_size=64), st.integers(0, 64))
def test_chunk_terms_sum_to_fingerprint(data, split_index):
    polynomial = PolynomialHash(chunk_bytes=64)
    expected = sum(
        byte * polynomial.base**position for position, byte in enumerate(data)
    )
    assert (
        polynomial.term(data[:split_index], 0)
        + polynomial.term(data[split_index:], split_index)
        - expected
    ) % polynomial.modulus == 0


def test_duplicate_groups_match_reference(spark):
    assert fields(
        find_exact_duplicates(make_texts_df(spark, make_corpus())), *REPORT_COLUMNS
    ) == reference_report(make_corpus())


def test_fingerprint_collisions_are_resolved_by_comparing_chunks(spark):
    rows = numbered(["xyab", "xyba", "xyab", "XYBA", "abxy", "xyba", "other"])
    # With base 1 the fingerprint is the sum of the bytes, so all anagrams collide.
    result_df = find_exact_duplicates(
        make_texts_df(spark, rows), polynomial=PolynomialHash(base=1, chunk_bytes=2)
    )
    assert fields(result_df, *REPORT_COLUMNS) == reference_report(rows)


def test_keeps_one_row_per_group_with_broadcast_disabled(spark):
    with session_settings(
        spark, {BROADCAST_ROWS_SETTING: 0, "spark.sql.autoBroadcastJoinThreshold": -1}
    ):
        deduplicated = fields(
            drop_exact_duplicates(make_texts_df(spark, make_corpus())), "doc_id", "text"
        )
    assert deduplicated == Counter(
        group[-1] for group in reference_groups(make_corpus())
    )
