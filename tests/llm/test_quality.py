"""Test the additive model on held-out data and its text features against hand-computed values."""

import random

import numpy as np
import pyarrow as pa
import pytest

from sluiceway.llm.additive_model import AdditiveModel, BoostingConfig
from sluiceway.llm.quality import (
    score_quality,
    compute_text_features,
    train_quality_model,
)
from tests.llm.corpus import (
    SYLLABLES,
    fields,
    numbered,
    make_edge_case_rows,
    random_prose,
    make_texts_df,
    with_conflicting_columns,
)
from tests.support import table

LABELS_SCHEMA = "doc_id bigint, quality int"

# Each function deliberately corrupts a synthetic text to create a low-quality example.
TEXT_CORRUPTIONS = [
    str.upper,
    lambda text: text.replace(" ", " >> "),
    lambda text: "\n".join([text[:40]] * 30),
    lambda text: " ".join(f"{word} {len(word) * 4711}" for word in text.split()),
]


def test_pairwise_terms_learn_interaction_that_main_effects_miss():
    features = np.random.default_rng(9).standard_normal((4_000, 4))
    labels = (features[:, 1] * features[:, 3] > 0).astype(float)

    def compute_accuracy(model):
        return np.mean((model.probabilities(features[3_000:]) > 0.5) == labels[3_000:])

    pairwise_model = AdditiveModel.fit(
        features[:3_000], labels[:3_000], BoostingConfig(pairs=1)
    )
    assert (
        pairwise_model.terms[-1].features == (1, 3)
        and compute_accuracy(pairwise_model) > 0.95
    )
    assert (
        compute_accuracy(
            AdditiveModel.fit(features[:3_000], labels[:3_000], BoostingConfig(pairs=0))
        )
        < 0.6
    )


def test_probabilities_are_calibrated_on_noisy_labels():
    rng = np.random.default_rng(10)
    features = rng.random((20_000, 2))
    model = AdditiveModel.fit(
        features, (rng.random(20_000) < features[:, 0]).astype(float)
    )
    assert np.abs(model.probabilities(features) - features[:, 0]).mean() < 0.04


def test_text_features_match_hand_computed_values():
    features = compute_text_features(
        pa.array([None, "Go go go 42!\nGo go go 42!\n#", ""])
    )
    expected = {
        "upper_case": 2 / 27,
        "white_space": 8 / 27,
        "symbols": 1 / 27,
        "words": 9,
        "letter_words": 6 / 9,
        "doubled_words": 2 / 9,
        "repeated_words": 5 / 9,
        "repeated_triples": 2 / 9,
        "repeated_lines": 1 / 3,
        "finished_lines": 2 / 3,
    }
    assert {name: features[name][1] for name in expected} == pytest.approx(expected)
    assert not any(values[0] or values[2] for values in features.values())
    assert not any(
        values[0] for values in compute_text_features(pa.array([""])).values()
    )


def test_detects_corruption_after_clean_prefix_in_held_out_texts(spark):
    rng = random.Random(11)
    labels = [int(rng.random() < 0.7) for _ in range(900)]
    texts = [
        random_prose(rng, rng.randint(10, 40), rng.choice(list(SYLLABLES)))
        for _ in labels
    ]
    texts = [
        (
            text
            if is_clean
            else f"{random_prose(rng, 12)}\n{rng.choice(TEXT_CORRUPTIONS)(text)}"
        )
        for text, is_clean in zip(texts, labels)
    ]
    rows = numbered(texts) + make_edge_case_rows(rng)
    label_rows = [
        *numbered(labels[:600]),
        (0, labels[0]),
        (1_000, 0),
        (1_001, None),
        (None, 1),
        (5_000, 1),
        (601, 7),
    ]
    documents_df = make_texts_df(spark, rows)
    model = train_quality_model(
        documents_df,
        with_conflicting_columns(table(spark, LABELS_SCHEMA, label_rows)),
        sample_rows=500,
    )
    scored_rows = fields(score_quality(documents_df, model), "doc_id", "quality_score")
    scores = dict(scored_rows.keys())
    assert scored_rows.total() == len(rows) and all(
        0 <= score <= 1 for _, score in scored_rows
    )
    assert (
        sum((scores[doc_id] >= 0.5) == labels[doc_id] for doc_id in range(600, 900))
        >= 0.97 * 300
    )
    assert scores[1_000] == scores[1_001]


@pytest.mark.parametrize("rows", [[], [(0, "text")]], ids=["empty", "unlabelled"])
def test_score_defaults_to_one_half_without_labels(spark, rows):
    documents_df = make_texts_df(spark, rows)
    scored_df = score_quality(
        documents_df, train_quality_model(documents_df, table(spark, LABELS_SCHEMA, []))
    )
    assert [row.quality_score for row in scored_df.collect()] == [0.5] * len(rows)
