"""Tests that document lookups give the same results with the broadcast, Bloom filter and shuffle join strategies."""

from collections import Counter

import pytest

from sluiceway.llm.bloom import BloomFilter
from sluiceway.llm.exact_dedup import drop_exact_duplicates
from sluiceway.llm.frames import (
    BROADCAST_ROWS_SETTING,
    DOC_KEY,
    DocumentLookup,
    document_key,
)
from sluiceway.session import session_settings
from tests.llm.corpus import fields, make_texts_df
from tests.llm.test_exact_dedup import make_corpus, reference_groups
from tests.support import to_multiset, table


def broadcast_row_limit(spark, max_rows):
    return session_settings(
        spark,
        {BROADCAST_ROWS_SETTING: max_rows, "spark.sql.autoBroadcastJoinThreshold": -1},
    )


@pytest.mark.parametrize(
    ("keys", "most_false_share"),
    [(0, 0), (3_200, 0.003), (6_400, 0.04), (12_800, 0.35)],
)
def test_bloom_filter_has_no_false_negatives_and_bounded_false_positives(
    spark, keys, most_false_share
):
    candidates_df, absent_df = BloomFilter(spark.range(keys), "id", 100).split(
        spark.range(50_000)
    )
    passed_ids, rejected_ids = (
        df.toArrow()["id"].to_pylist() for df in (candidates_df, absent_df)
    )
    assert (
        sorted(passed_ids + rejected_ids) == list(range(50_000))
        and min(rejected_ids) >= keys
    )
    assert len(passed_ids) - keys <= most_false_share * (50_000 - keys)


@pytest.mark.parametrize("limit", [1_000, 2, 0], ids=["broadcast", "filter", "shuffle"])
def test_lookup_joins_or_removes_matching_rows(spark, limit):
    rows = [(number % 600, f"text {number % 600}") for number in range(700)] + [
        (None, None),
        (None, "other"),
    ]
    keyed_df = table(spark, "id bigint, text string", rows).withColumn(
        DOC_KEY, document_key("id", "text")
    )
    expected = Counter(row for row in rows if row[1] is None or row[0] in range(200))
    with broadcast_row_limit(spark, limit):
        lookup = DocumentLookup(
            keyed_df.filter("text IS NULL OR id < 200").select(DOC_KEY).distinct()
        )
        assert to_multiset(lookup.join(keyed_df).drop(DOC_KEY)) == expected
        assert (
            to_multiset(lookup.remove_from(keyed_df).drop(DOC_KEY))
            == Counter(rows) - expected
        )


@pytest.mark.parametrize("meet", [DocumentLookup.join, DocumentLookup.remove_from])
def test_bloom_filter_is_applied_before_shuffle(spark, capsys, meet):
    with broadcast_row_limit(spark, 10):
        meet(
            DocumentLookup(spark.range(100).toDF(DOC_KEY)),
            spark.range(1_000).toDF(DOC_KEY),
        ).explain()
    shuffled_branch = (
        capsys.readouterr()
        .out.partition("SortMergeJoin")[2]
        .partition("Range (0, 1000")[0]
    )
    assert (
        "BroadcastHashJoin" in shuffled_branch.partition("Exchange hashpartitioning")[2]
    )


def test_exact_dedup_with_bloom_filter_keeps_one_row_per_group(spark):
    with broadcast_row_limit(spark, 2):
        deduplicated = fields(
            drop_exact_duplicates(make_texts_df(spark, make_corpus())), "doc_id", "text"
        )
    assert deduplicated == Counter(
        group[-1] for group in reference_groups(make_corpus())
    )
