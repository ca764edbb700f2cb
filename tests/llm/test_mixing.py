"""Test that raked sampling probabilities meet all target margins, using independently computed totals."""

import random
from collections import Counter

import numpy as np
import pytest

from sluiceway.llm.frames import BROADCAST_ROWS_SETTING
from sluiceway.llm.mixing import (
    BALANCED_MARGINS,
    LOCAL_CELLS_SETTING,
    ExplicitMargin,
    SmoothedMargin,
    sample_mixture,
    fit_mixture,
    fit_raking_factors,
    with_word_count_and_topic,
)
from sluiceway.session import session_settings
from tests.llm.corpus import (
    replace_random_words,
    fields,
    numbered,
    make_edge_case_rows,
    random_prose,
    make_texts_df,
    with_conflicting_columns,
)
from tests.support import table

SCHEMA = "doc_id bigint, source string, lang string, topic int, n_words bigint"
COLUMNS = ("source", "lang", "topic", "n_words", "probability", "sampled")


def make_corpus():
    rng, rows = random.Random(6), []
    for doc_id in range(12_000):
        source = rng.choices(["web", "books", "code", None], [70, 15, 10, 5])[0]
        lang = rng.choices(["aa", "bb"], [9 if source == "web" else 2, 1])[0]
        rows.append(
            (
                doc_id,
                source,
                lang,
                rng.choices([0, 1, 2], [3, 2, 1])[0],
                rng.randrange(200),
            )
        )
    return [
        *rows,
        (None, "web", "aa", 0, None),
        (-1, "web", "aa", 0, -5),
        (-2, "web", None, None, 0),
        rows[0],
    ]


def fit_and_sample(spark, rows, margins, keep_share):
    documents_df = with_conflicting_columns(table(spark, SCHEMA, rows))
    mixture = fit_mixture(documents_df, margins, keep_share=keep_share)
    return mixture, list(
        fields(
            sample_mixture(documents_df, mixture, identity=["doc_id"]), *COLUMNS
        ).elements()
    )


def token_shares(rows, column, weight_column):
    token_totals = Counter()
    for row in (dict(zip(COLUMNS, row)) for row in rows):
        token_totals[row[column]] += max(row["n_words"] or 0, 0) * (
            row[weight_column] if weight_column else 1
        )
    return {
        value: tokens / token_totals.total()
        for value, tokens in token_totals.items()
        if tokens
    }


def test_expected_and_sampled_token_shares_match_all_three_margins(spark):
    margins = [
        ExplicitMargin("source", {"web": 0.4, "books": 0.3, "code": 0.2, None: 0.1}),
        ExplicitMargin("lang", {"aa": 0.65, "bb": 0.35}),
        ExplicitMargin("topic", {0: 0.4, 1: 0.3, 2: 0.3}),
    ]
    mixture, rows = fit_and_sample(spark, make_corpus(), margins, 0.3)
    assert mixture.gap < 1e-6
    assert mixture.tokens == pytest.approx(
        0.3 * sum(max(row[4] or 0, 0) for row in make_corpus())
    )
    assert max(row[4] for row in rows) == 1
    for margin in margins:
        assert token_shares(rows, margin.column, "probability") == pytest.approx(
            margin.weights, abs=1e-6
        )
        assert token_shares(rows, margin.column, "sampled") == pytest.approx(
            margin.weights, abs=0.025
        )


def test_smoothing_pools_small_categories_and_tiny_category_does_not_shrink_sample(
    spark,
):
    input_rows = [*make_corpus(), (-3, "web", "tiny", 0, 1)]
    mixture, rows = fit_and_sample(
        spark,
        input_rows,
        [SmoothedMargin("source", 0.5, named=1), SmoothedMargin("lang")],
        0.4,
    )
    web_share = token_shares(rows, "source", None)["web"]
    assert token_shares(rows, "source", "probability")["web"] == pytest.approx(
        web_share**0.5 / (web_share**0.5 + (1 - web_share) ** 0.5)
    )
    assert mixture.tokens == pytest.approx(
        0.4 * sum(max(row[4] or 0, 0) for row in input_rows)
    )


def test_high_cardinality_sources_get_individual_targets(spark):
    rows = [
        (0, "hot", "aa", 0, 50_000),
        *((doc_id, f"s{doc_id}", "aa", 0, 100) for doc_id in range(1, 1_001)),
    ]
    _, result = fit_and_sample(spark, rows, BALANCED_MARGINS, 0.6)
    expected = {source: 0.2 if source == "hot" else 0.8 for _, source, *_ in rows}
    assert {row[0]: row[4] for row in result} == pytest.approx(expected)


@pytest.mark.parametrize(
    "settings",
    [
        {},
        {
            LOCAL_CELLS_SETTING: 10,
            BROADCAST_ROWS_SETTING: 10,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        },
    ],
    ids=["in_memory", "in_spark"],
)
def test_local_and_distributed_raking_match_smoothed_shares(spark, settings):
    rng = random.Random(8)
    sources = [None, *(f"s{i}" for i in range(400))]
    cells = [
        (source, lang, topic)
        for source in sources
        for lang in ("aa", None)
        for topic in (0, 1, None)
    ]
    rows = [
        (doc_id, *cell, rng.randint(20, 200 if cell[1] else 80))
        for doc_id, cell in enumerate(cells)
    ]
    with session_settings(spark, settings):
        mixture, result = fit_and_sample(
            spark, [*rows, (-1, "wordless", "aa", 0, 0)], BALANCED_MARGINS, 0.6
        )
    assert len(result) == len(rows) + 1 and mixture.gap < 1e-8
    assert mixture.tokens == pytest.approx(0.6 * sum(row[4] for row in rows))
    for margin in BALANCED_MARGINS:
        smoothed_weights = {
            value: share**0.7
            for value, share in token_shares(result, margin.column, None).items()
        }
        expected = {
            value: weight / sum(smoothed_weights.values())
            for value, weight in smoothed_weights.items()
        }
        assert token_shares(result, margin.column, "probability") == pytest.approx(
            expected
        )


def test_scarce_category_caps_sample_size_and_missing_category_share_is_redistributed(
    spark,
):
    rows = [
        (0, "web", "aa", 0, 900),
        (1, "books", "aa", 0, 100),
        (2, "spam", "aa", 0, 50),
    ]
    mixture, result = fit_and_sample(
        spark,
        rows,
        [ExplicitMargin("source", {"web": 1, "books": 1, "absent": 5})],
        0.9,
    )
    assert mixture.tokens == pytest.approx(200)
    assert {row[0]: row[4] for row in result} == pytest.approx(
        {"web": 1 / 9, "books": 1, "spam": 0}
    )


def test_gap_reports_conflicting_targets(spark):
    rows = [(0, "web", "aa", 0, 100), (1, "books", "bb", 0, 100)]
    mixture, result = fit_and_sample(
        spark,
        rows,
        [
            ExplicitMargin("source", {"web": 9, "books": 1}),
            ExplicitMargin("lang", {}, rest=0),
        ],
        0.5,
    )
    assert mixture.gap == pytest.approx(0.9) and not any(row[5] for row in result)


def test_raking_preserves_cell_odds_ratio():
    levels = [np.array([0, 0, 1, 1]), np.array([0, 1, 0, 1])]
    _, cells = fit_raking_factors(
        np.array([400.0, 100, 200, 300]),
        levels,
        [np.array([50.0, 50]), np.array([30.0, 70])],
    )
    assert cells[0] * cells[3] / (cells[1] * cells[2]) == pytest.approx(6)


def test_counts_words_and_assigns_most_similar_pairs_to_same_topic(spark):
    rng = random.Random(7)
    texts = [random_prose(rng, 40) for _ in range(100)]
    rows = numbered(
        texts + [replace_random_words(rng, text, 3) for text in texts]
    ) + make_edge_case_rows(rng)
    enriched_rows = fields(
        with_word_count_and_topic(make_texts_df(spark, rows)),
        "doc_id",
        "text",
        "n_words",
        "topic",
    )
    assert all(
        n_words == len((text or "").encode().split())
        for _, text, n_words, _ in enriched_rows
    )
    topics = {doc_id: topic for doc_id, _, _, topic in enriched_rows}
    assert set(topics.values()) == set(range(8)) and topics[1_000] == topics[1_001] == 0
    assert sum(topics[doc_id] == topics[doc_id + 100] for doc_id in range(100)) >= 70
