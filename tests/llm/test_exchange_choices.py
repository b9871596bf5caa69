"""Tests that class selection is deduplicated across singleton words with the same class context."""

import numpy as np

from driftwatch.llm import sharded_exchange
from driftwatch.llm.exchange_clustering import best_classes


def test_identical_contexts_are_evaluated_once_and_match_per_word_results(monkeypatch):
    assignment, following, preceding = np.random.default_rng(0).integers(
        1, 5, (3, 2_000)
    )
    class_bigrams = np.ones((5, 5))
    ones = np.ones(2_000, np.int64)
    self_counts = np.zeros(2_000, np.int64)
    np.add.at(class_bigrams, (assignment, following), 1)
    np.add.at(class_bigrams, (preceding, assignment), 1)
    expected = best_classes(
        np.eye(5)[following],
        np.eye(5)[preceding],
        self_counts,
        assignment,
        class_bigrams,
    )
    batch_sizes = []

    def spy_best_classes(following_counts, *args):
        batch_sizes.append(len(following_counts))
        return best_classes(following_counts, *args)

    monkeypatch.setattr(sharded_exchange, "best_classes", spy_best_classes)
    contexts = [(ones, following, ones), (ones, preceding, ones)]
    assert (
        sharded_exchange._choices(contexts, self_counts, assignment, class_bigrams)
        == expected
    ).all()
    assert (expected != assignment).any() and sum(batch_sizes) == 4**3
