"""Test the byte-level CNN's gradients and its language identification accuracy on unseen texts."""

import random

import numpy as np
import pytest

from sluiceway.llm.byte_cnn import ByteCNN, NetworkConfig
from sluiceway.llm.language_id import identify_language, train_language_model
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    SYLLABLES,
    fields,
    numbered,
    make_edge_case_rows,
    random_prose,
    make_texts_df,
    with_conflicting_columns,
)
from tests.support import table


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(8)
    rows = [
        (n, random_prose(rng, 8, lang), lang, None)
        for n, lang in enumerate(["aa"] * 900 + ["bb"] * 90 + ["cc"] * 5)
    ]
    rows += [(*row, "aa", None) for row in make_edge_case_rows(rng)] + [
        (-1, "12 34", "digits", None),
        (-2, "text", None, None),
    ]
    return train_language_model(
        with_conflicting_columns(table(spark, DOCUMENTS_SCHEMA, rows)),
        NetworkConfig(steps=150),
        sample_rows=200,
    )


def test_gradients_match_finite_differences():
    network = ByteCNN(
        NetworkConfig(window=12, widths=(1, 3), filters=3, embedding=2), classes=3
    )
    network.weights = {
        name: value.astype(float) for name, value in network.weights.items()
    }
    data = np.frombuffer(b"abcdefghijklmnopqrstuvwxyz", np.uint8)
    labels = np.array([0, 2])
    window_bounds = np.array([0, 12]), np.array([14, 26])

    def compute_loss():
        return -np.log(
            network.probabilities(data, *window_bounds)[[0, 1], labels]
        ).mean()

    for name, gradient in network.gradients(
        network.windows(data, *window_bounds), labels
    ).items():
        max_index = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        baseline_loss = compute_loss()
        network.weights[name][max_index] += 1e-3
        assert (compute_loss() - baseline_loss) / 1e-3 == pytest.approx(
            gradient[max_index], rel=0.02
        )
        network.weights[name][max_index] -= 1e-3


def test_classifies_unseen_texts_including_rare_language(spark, model):
    rng = random.Random(9)
    languages = list(SYLLABLES) * 60
    rows = numbered(
        rng.choice([str, str.upper])(random_prose(rng, 3, lang)) for lang in languages
    )
    predictions = fields(
        identify_language(make_texts_df(spark, rows), model), "doc_id", "lang_pred"
    )
    assert model.languages == list(SYLLABLES)
    assert sum(languages[doc_id] == lang for doc_id, lang in predictions) >= 0.98 * len(
        rows
    )


def test_scores_full_text_and_marks_texts_without_letters_undetermined(spark, model):
    rng = random.Random(10)
    rows = [
        (0, f"{random_prose(rng, 60, 'aa')} {random_prose(rng, 200, 'bb')}"),
        (1, "12 + 3 = €15 🌊"),
        *make_edge_case_rows(rng),
    ]
    predictions = fields(
        identify_language(make_texts_df(spark, rows), model),
        "doc_id",
        "lang_pred",
        "lang_score",
    )
    predictions_by_id = {doc_id: (lang, score) for doc_id, lang, score in predictions}
    assert predictions.total() == len(rows) and all(
        0 <= score <= 1 for _, _, score in predictions
    )
    assert predictions_by_id[0][0] == "bb" and 0.6 < predictions_by_id[0][1] < 0.9
    assert predictions_by_id[1_003][0] == "aa"
    assert {predictions_by_id[doc_id] for doc_id in (1, 1_000, 1_001, 1_002)} == {
        ("und", 0.0)
    }


def test_model_trained_without_labels_predicts_undetermined(spark):
    documents_df = table(spark, DOCUMENTS_SCHEMA, [(0, "some words", None, None)])
    [row] = identify_language(
        documents_df, train_language_model(documents_df)
    ).collect()
    assert (row.lang_pred, row.lang_score) == ("und", 0.0)
