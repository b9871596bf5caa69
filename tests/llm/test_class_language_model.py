"""Tests for the class bigram model, using brute-force counts and a grammar with known classes."""

import itertools
import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from driftwatch.llm.class_language_model import (
    ClassModel,
    ClusteringConfig,
    ClusteringUnits,
    score_documents,
)
from driftwatch.llm.exchange_clustering import (
    best_classes,
    count_class_bigrams,
    run_exchange_clustering,
)
from tests.llm.corpus import (
    TINY_SIZES,
    create_documents_df,
    ascii_lower,
    make_edge_case_documents,
    generate_text,
    with_clashing_columns,
    split_words,
)


def likelihood(bigrams, assignment, num_classes):
    class_bigrams = count_class_bigrams(bigrams, assignment, num_classes)
    terms = (class_bigrams, class_bigrams.sum(axis=0), class_bigrams.sum(axis=1))
    joint, *marginals = (
        (counts * np.log(np.maximum(counts, 1))).sum() for counts in terms
    )
    return joint - sum(marginals)


def test_counts_and_scores_match_brute_force_with_single_word_class(spark):
    docs = [
        (id_, generate_text(id_, 3 * id_).title()) for id_ in range(40)
    ] + make_edge_case_documents()
    tokenized_docs = [
        (id_, [*split_words(ascii_lower(text)), ""]) for id_, text in docs
    ]
    train_docs = [
        tokens for id_, tokens in tokenized_docs if id_ is not None and id_ % 2 == 0
    ]
    counts = Counter(itertools.chain(*train_docs))
    transitions = Counter(
        pair
        for tokens in train_docs
        for pair in itertools.pairwise(map(bool, ["", *tokens]))
    )
    total = counts.total()
    class_counts = {False: counts[""], True: counts.total() - counts[""]}

    def bigram_probability(previous, token):
        row = {target: transitions[bool(previous), target] for target in class_counts}
        backoff_weight = 1 + sum(map(bool, row.values()))
        prior = (class_counts[bool(token)] + 1) / (total + 2)
        smoothed_count = max(counts[token] - 0.75, 0) + (
            0.75 * (len(counts) - 1) + 1
        ) / len(counts)
        emission = smoothed_count / (class_counts[True] + 1) if token else 1
        return (
            emission
            * (row[bool(token)] + backoff_weight * prior)
            / (sum(row.values()) + backoff_weight)
        )

    docs_df = create_documents_df(spark, docs).withColumn("copy", F.col("text"))
    input_df = with_clashing_columns(docs_df, "score", "Learned")
    is_even = F.col("doc_id") % 2 == 0
    rows = score_documents(
        input_df, is_even, clustering=ClusteringConfig(2), sizes=TINY_SIZES
    ).collect()
    assert len(rows) == len(docs)
    for row in rows:
        tokens = [*split_words(ascii_lower(row.copy)), ""]
        base_score = sum(
            math.log10((counts[token] + 1) / (total + len(counts) + 1))
            for token in tokens
        )
        score = sum(
            math.log10(bigram_probability(*pair))
            for pair in itertools.pairwise(["", *tokens])
        )
        assert (row.n_tokens, row.train_tokens) == (len(tokens), total)
        assert row.n_known == sum(token in counts for token in tokens)
        assert (row.base_score, row.score) == pytest.approx((base_score, score))
        assert row.perplexity == pytest.approx(10 ** (-score / len(tokens)))


def test_held_out_grammatical_text_scores_above_unigram_baseline_and_shuffled_text(
    spark,
):
    rng = random.Random(0)
    word_classes = [
        [f"{stem}{number}" for number in range(12)]
        for stem in ("the", "red", "cat", "ran")
    ]
    texts = [
        [rng.choice(word_class) for word_class in word_classes * 8] for _ in range(120)
    ]
    texts += [rng.sample(words, len(words)) for words in texts[100:]]
    docs_df = create_documents_df(spark, enumerate(map(" ".join, texts)))
    rows = sorted(
        score_documents(
            docs_df, F.col("doc_id") < 100, clustering=ClusteringConfig(9)
        ).collect()
    )
    assert all(
        row.score > row.base_score + 15 and row.perplexity < 14 for row in rows[100:120]
    )
    assert all(row.perplexity > 100 for row in rows[120:])


def test_rare_words_with_same_suffix_are_clustered_by_their_own_bigrams(spark):
    count = 2 * ClusteringConfig().frequent_words
    texts = [f"the n{n}xx sleeps we v{n}xx it" for n in range(count)] * 2
    test_texts = [
        f"the {prefix}{n}xx sleeps we v0xx it" for prefix in "nv" for n in range(count)
    ]
    docs_df = create_documents_df(spark, enumerate(texts + test_texts))
    rows = sorted(score_documents(docs_df, F.col("doc_id") < len(texts)).collect())
    pairs = zip(rows[-2 * count : -count], rows[-count:], strict=True)
    assert all(noun.score > verb.score + 3 for noun, verb in pairs)


def test_scores_do_not_depend_on_blocks_or_shards(spark):
    docs = [(id_, generate_text(id_, 4 * id_)) for id_ in range(30)]
    unsharded = sorted(score_documents(create_documents_df(spark, docs, 1)).collect())
    sharded = sorted(
        score_documents(create_documents_df(spark, docs), sizes=TINY_SIZES).collect()
    )
    assert [row.score for row in sharded] == pytest.approx(
        [row.score for row in unsharded]
    )


def test_best_classes_match_brute_force():
    rng = np.random.default_rng(0)
    sequence = rng.zipf(1.3, 600) % 40
    bigrams = np.zeros((40, 40))
    np.add.at(bigrams, (np.roll(sequence, 1), sequence), 1)
    assignment = np.append(0, rng.integers(1, 5, 39))
    self_counts = bigrams.diagonal()
    off_diagonal = bigrams - np.diag(self_counts)
    class_bigrams = count_class_bigrams(bigrams, assignment, 5)
    following = off_diagonal @ np.eye(5)[assignment]
    preceding = off_diagonal.T @ np.eye(5)[assignment]
    actual = best_classes(
        following[1:], preceding[1:], self_counts[1:], assignment[1:], class_bigrams
    )
    for word, best_class in enumerate(actual, 1):
        candidates = {
            target: np.where(np.arange(40) == word, target, assignment)
            for target in range(1, 5)
        }
        assert best_class == max(
            candidates, key=lambda target: likelihood(bigrams, candidates[target], 5)
        )


def test_empty_training_set_and_empty_input(spark):
    (row,) = score_documents(
        create_documents_df(spark, [(1, "a b")]), F.lit(False)
    ).collect()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.base_score) == (3, 0, 0, 0)
    assert row.perplexity == pytest.approx(ClusteringConfig().classes)
    assert score_documents(create_documents_df(spark, [])).collect() == []


def test_exchange_clustering_converges_to_local_optimum():
    sequence = np.random.default_rng(0).zipf(1.3, 3_000) % 20
    bigrams = np.zeros((20, 20))
    np.add.at(bigrams, (np.roll(sequence, 1), sequence), 1)
    assignment = run_exchange_clustering(bigrams, 5, max_sweeps=50)
    assert assignment[0] == 0 and assignment[1:].min() > 0
    for word, target in itertools.product(range(1, 20), range(1, 5)):
        candidate = np.where(np.arange(20) == word, target, assignment)
        assert (
            likelihood(bigrams, candidate, 5)
            <= likelihood(bigrams, assignment, 5) + 1e-6
        )


def test_probabilities_sum_to_one():
    class_bigrams = np.array([[0.0, 3, 0], [3, 4, 0], [0, 0, 0]])
    model = ClassModel(
        ClusteringUnits([], 2), np.arange(3), class_bigrams, np.array([0, 3, 0]), 0.75
    )
    assert model.transitions().sum(axis=1) == pytest.approx(1)
    assert model.emissions(
        np.full(4, 1), np.array([4, 2, 1, 0])
    ).sum() == pytest.approx(1)
    assert model.emissions(np.array([2]), np.array([0])) == pytest.approx(1)
