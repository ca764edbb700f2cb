"""Tests that oversized LSH buckets caused by a shared passage are split without losing relevant candidate pairs."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from sluiceway.llm import crowds
from sluiceway.llm import jaccard_join as joining
from sluiceway.llm.minhash import SimilarityConfig
from tests.llm.corpus import replace_random_words, numbered, make_texts_df, words
from tests.llm.test_jaccard_join import reference_classes
from tests.support import to_multiset, table

SIMILARITY = SimilarityConfig()
CROWD_ID = 7


@pytest.fixture(autouse=True)
def small_crowds(monkeypatch):
    monkeypatch.setattr(crowds, "MIN_LOOSE_NODES", 12)
    monkeypatch.setattr(crowds, "SAMPLE_SHARE", 1.0)


def split_one_bucket(spark, signatures):
    rows = [
        (node, CROWD_ID, len(signatures), row.tobytes())
        for node, row in enumerate(signatures.astype(np.uint16))
    ]
    members_df = table(
        spark, "node bigint, group bigint, size bigint, signature binary", rows
    )
    return crowds.split_crowds(
        members_df.drop("signature"), members_df.select("node", "signature"), SIMILARITY
    )


def make_sparse_signatures(count, num_nonzero):
    """Return signatures that are all zeros except for ``num_nonzero`` values at random positions."""
    rng = np.random.default_rng(num_nonzero)
    nonzero_mask = rng.random((count, SIMILARITY.values)).argsort(axis=1) < num_nonzero
    return rng.integers(1, 2**16, nonzero_mask.shape) * nonzero_mask


def test_pairs_at_pruning_threshold_still_share_a_bucket(spark):
    max_mismatches = SIMILARITY.most_mismatches
    edge_cases = np.zeros((6, SIMILARITY.values), np.int64)
    # Loose members differ from the common (all-zero) signature in more than max_mismatches positions. The pairs are
    # loose/loose and loose/close, each sharing exactly one nonzero value, followed by two members that are not loose.
    (
        edge_cases[0, :max_mismatches],
        edge_cases[1, :max_mismatches],
        edge_cases[:2, max_mismatches],
    ) = (1, 2, 3)
    edge_cases[2, :max_mismatches], edge_cases[2:4, max_mismatches] = 4, 5
    edge_cases[4, :max_mismatches], edge_cases[5, :max_mismatches] = 6, 7
    signatures = np.vstack(
        [edge_cases, make_sparse_signatures(300, max_mismatches + 3)]
    )
    buckets = defaultdict(set)
    for node, group in split_one_bucket(spark, signatures).collect():
        buckets[group].add(node)

    candidate_pairs = {
        pair
        for members in buckets.values()
        for pair in combinations(sorted(members), 2)
    }
    unpruned_pairs = set(
        zip(*SIMILARITY.prune(signatures, *np.triu_indices(len(signatures), 1)))
    )
    assert unpruned_pairs | {(0, 1), (2, 3), (4, 5)} <= candidate_pairs
    assert buckets[CROWD_ID] == {3, 4, 5} and len(candidate_pairs) < 100


def test_bucket_of_near_duplicates_is_not_split(spark):
    assert split_one_bucket(spark, make_sparse_signatures(100, 10)) is None


def test_join_with_shared_passage_matches_all_pairs_reference(spark, monkeypatch):
    rng, split_results = random.Random(11), []
    passage = words(rng, 100)
    texts = [
        " ".join(passage + words(rng, suffix_length))
        for suffix_length in [*range(0, 60, 2), *[70] * 500]
    ]
    rows = numbered(
        [
            *texts,
            *(
                replace_random_words(rng, text, rng.randint(1, 5))
                for text in texts[::10]
            ),
            None,
            "",
        ]
    )

    def spy_split_crowds(*args):
        split_results.append(crowds.split_crowds(*args))
        return split_results[-1]

    monkeypatch.setattr(joining, "BLOCK_NODES", 16)
    monkeypatch.setattr(joining, "split_crowds", spy_split_crowds)
    result = to_multiset(joining.jaccard_join(make_texts_df(spark, rows)))
    assert split_results[0] is not None
    assert result == Counter(
        (row[0], group[0][0], len(group), links)
        for row, group, links in reference_classes(rows)
    )
