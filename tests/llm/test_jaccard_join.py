"""Test the Jaccard join against a brute-force reference, and unit test its building blocks."""

import random
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest

from sluiceway.llm import jaccard_join as joining
from sluiceway.llm.batches import ARROW_BATCH_BYTES_SETTING
from sluiceway.llm.components import connected_components
from sluiceway.llm.minhash import SimilarityConfig
from sluiceway.session import session_settings
from tests.llm.corpus import (
    replace_random_words,
    fields,
    numbered,
    make_edge_case_rows,
    random_prose,
    make_texts_df,
    words,
)
from tests.support import to_multiset, table


def shingles(text):
    tokens = (text or "").lower().encode().split()
    return (
        {tuple(tokens[start : start + 5]) for start in range(max(len(tokens) - 4, 1))}
        if tokens
        else set()
    )


def jaccard(left, right):
    intersection_size = len(left & right)
    return intersection_size and intersection_size / (
        len(left) + len(right) - intersection_size
    )


def make_corpus():
    """Build a corpus of exact duplicates and near duplicates above and below the similarity threshold.

    It also includes a pair exactly at the threshold, a chain of overlapping texts and texts sharing a passage.
    """
    rng = random.Random(5)
    base_text = " ".join(words(rng, 200))
    chain_words = words(rng, 260)
    shared_passage = random_prose(rng, 8)
    threshold_words = [f"w{i}" for i in range(14)]
    texts = [
        *(replace_random_words(rng, base_text, rng.randrange(6)) for _ in range(90)),
        *(" ".join(chain_words[start : start + 100]) for start in range(0, 160, 8)),
        *(
            f"{shared_passage} {random_prose(rng, rng.randint(1, 5))}"
            for _ in range(60)
        ),
        *["Two words"] * 70,
        "two  WORDS",
        " ".join(threshold_words),
        " ".join(threshold_words[:12]),
        " ".join(threshold_words[3:]),
    ]
    edge_case_rows = make_edge_case_rows(rng)
    return (
        numbered(
            [
                base_text,
                *rng.sample(texts, len(texts)),
                replace_random_words(rng, edge_case_rows[3][1], 50),
            ]
        )
        + edge_case_rows
    )


def reference_classes(rows):
    """Return each distinct row with its near-duplicate class (sorted by ID) and its link count."""
    shingle_sets = {row: shingles(row[1]) for row in rows}
    classes, link_counts = {row: {row} for row in shingle_sets}, Counter()
    for left, right in combinations(shingle_sets, 2):
        if jaccard(shingle_sets[left], shingle_sets[right]) >= 0.8:
            link_counts.update([left, right])
            classes |= dict.fromkeys(merged := classes[left] | classes[right], merged)
    return [
        (row, sorted(classes[row], key=lambda member: member[0] or 0), link_counts[row])
        for row in shingle_sets
    ]


def test_links_and_classes_match_brute_force_when_groups_span_many_tiles(
    spark, monkeypatch
):
    monkeypatch.setattr(joining, "BLOCK_NODES", 16)
    with session_settings(spark, {ARROW_BATCH_BYTES_SETTING: 20_000}):
        result = to_multiset(joining.jaccard_join(make_texts_df(spark, make_corpus())))
    expected = [
        (row[0], group[0][0], len(group), n_links)
        for row, group, n_links in reference_classes(make_corpus())
    ]
    assert result == Counter(expected)


def test_drop_near_duplicates_keeps_first_row_per_class(spark, monkeypatch):
    monkeypatch.setattr(joining, "BLOCK_NODES", 16)
    deduplicated = fields(
        joining.drop_near_duplicates(make_texts_df(spark, make_corpus())),
        "doc_id",
        "text",
    )
    assert deduplicated == Counter(
        {group[0] for _, group, _ in reference_classes(make_corpus())}
    )


def test_chain_of_overlapping_texts_compares_only_nearby_texts(spark, monkeypatch):
    """Texts one step apart have a Jaccard similarity of 0.85; texts two steps apart have 0.71."""
    chain_length = 600
    original_verified_pairs = joining._verified_pairs
    tile_row_count = spark.sparkContext.accumulator(0)

    def verified_pairs_spy(similarity, close, tiles):
        tile_row_count.add(tiles.rows.num_rows)
        return original_verified_pairs(similarity, close, tiles)

    monkeypatch.setattr(joining, "BLOCK_SHINGLES", 200)
    monkeypatch.setattr(joining, "_verified_pairs", verified_pairs_spy)
    texts = [
        " ".join(f"w{8 * step + offset}" for offset in range(100))
        for step in range(chain_length)
    ]
    result = to_multiset(joining.jaccard_join(make_texts_df(spark, numbered(texts))))
    assert result == Counter(
        (step, 0, chain_length, 1 + (0 < step < chain_length - 1))
        for step in range(chain_length)
    )
    assert tile_row_count.value < 20 * chain_length


def test_posterior_matches_normalized_likelihood_tail():
    grid = np.linspace(0, 1, 200_001)
    likelihood = grid**24 * (1 - grid) ** 8
    assert SimilarityConfig().posterior(24, 32) == pytest.approx(
        likelihood[grid >= 0.8].sum() / likelihood.sum(), rel=1e-3
    )


@pytest.mark.parametrize(("edits", "survivors"), [(4, 300), (25, 0)])
def test_pruning_keeps_pairs_above_threshold_and_drops_pairs_far_below(
    edits, survivors
):
    rng = random.Random(edits)
    config = SimilarityConfig()
    texts = [" ".join(words(rng, 200)) for _ in range(300)]
    texts += [replace_random_words(rng, text, edits) for text in texts]
    signatures = config.signature_matrix(
        config.sketches(pa.array(texts)).field("signature")
    )
    exact_similarities = [
        jaccard(shingles(left), shingles(right))
        for left, right in zip(texts, texts[300:])
    ]
    assert (signatures[:300] == signatures[300:]).mean() == pytest.approx(
        np.mean(exact_similarities), abs=0.01
    )
    assert (
        len(config.prune(signatures, np.arange(300), np.arange(300, 600))[0])
        == survivors
    )


def test_connected_components_handles_long_path_and_hub_with_largest_id(spark):
    path = random.Random(6).sample(range(40), 40)
    edges = [*pairwise(path), *((500, leaf) for leaf in range(100, 300)), (900, 900)]
    expected = [(node, 0) for node in range(1, 40)] + [
        (node, 100) for node in [*range(101, 300), 500]
    ]
    assert to_multiset(
        connected_components(table(spark, "a bigint, b bigint", edges))
    ) == Counter(expected)
