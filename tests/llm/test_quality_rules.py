"""Tests for text statistics against a Python reference, and for the rules learned from them."""

from collections import Counter

import numpy as np

from driftwatch.llm.covering import Condition, Rule, learn_covering_rules
from driftwatch.llm.quality_rules import DecisionList, learn_decision_list
from driftwatch.llm.text_statistics import COUNT_COLUMNS, RATIO_COLUMNS, with_statistics
from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_documents,
    generate_text,
    with_clashing_columns,
    split_words,
)


def expected_quality_counts(text):
    words = tuple(split_words(text))
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    windows = [words[i : i + 8] for i in range(len(words) - 7)]
    window_counts = Counter(windows)
    repeated_positions = {
        i + offset
        for i, window in enumerate(windows)
        if window_counts[window] > 1
        for offset in range(8)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_counts_match_python_reference(spark):
    texts = ["a " * 8, "a " * 9, "x\nx\n \n \nx\r\nx \n", "<b>#1 & 5% | $*</b>"]
    texts += [
        f"{generate_text(0, n)} then\n{generate_text(0, n)} and {generate_text(0, n - 3)}"
        for n in range(5, 14)
    ]
    docs = [*enumerate(texts), *make_edge_case_documents()]
    stats_df = with_statistics(
        with_clashing_columns(create_documents_df(spark, docs), "N_WORDS", "words")
    )
    actual = Counter(map(tuple, stats_df.select("doc_id", *COUNT_COLUMNS).collect()))
    assert actual == Counter(
        (id_, *expected_quality_counts(text)) for id_, text in docs
    )


def test_ratios(spark):
    stats_df = with_statistics(
        create_documents_df(spark, [(1, "Éa 12!\nÉa 12!\n$$"), (2, None)])
    ).sort("doc_id")
    assert [tuple(row) for row in stats_df.select(*RATIO_COLUMNS).collect()] == [
        (2 / 5, 0, 1 / 3, 3 / 5, 12 / 5, 2 / 12, 4 / 12, 2 / 12),
        (0,) * 8,
    ]


def test_first_matching_rule_takes_precedence(spark):
    def make_text_with_repeat(num_words):
        return f"{generate_text(1, 15)} {' '.join(map(str, range(num_words - 30)))} {generate_text(1, 15)}"

    texts = [
        generate_text(2, 19),
        generate_text(2, 20),
        make_text_with_repeat(100),
        make_text_with_repeat(99),
    ]
    texts += [f"{generate_text(2, 30)} ####", None]
    rules = DecisionList((Rule((Condition("symbols_per_word", True, 0.1),)),))
    result_df = rules.judge(create_documents_df(spark, enumerate(texts))).sort("doc_id")
    assert [
        (row.base_failed, row.kept, row.rejected_by) for row in result_df.collect()
    ] == [
        (True, False, "n_words < 20"),
        (False, True, None),
        (False, True, None),
        (True, False, "100 * n_repeat_words > 30 * n_words"),
        (False, False, "symbols_per_word > 0.1"),
        (True, False, "n_words < 20"),
    ]


def test_learned_rules_classify_unlabelled_documents_without_python_udfs(spark, capsys):
    # Synthetic low-quality data: every fifth text is uppercase; otherwise every seventh is symbol-heavy.
    def make_text(id_):
        text = generate_text(id_, 40 + id_ % 50)
        return (
            text.upper()
            if id_ % 5 == 0
            else text.replace(" ", " | ") if id_ % 7 == 0 else text
        )

    is_clean = {id_: bool(id_ % 5 and id_ % 7) for id_ in range(300)}
    docs_df = create_documents_df(
        spark,
        [*((id_, make_text(id_)) for id_ in is_clean), *make_edge_case_documents()],
    )
    labels = [(id_, int(is_clean[id_])) for id_ in range(200)] + [
        (1, 1),
        (2, 0),
        (3, None),
        (None, 0),
    ]
    rules = learn_decision_list(
        docs_df, spark.createDataFrame(labels, "doc_id long, quality int")
    )
    accepted_df = rules.judge(docs_df).filter("kept AND doc_id BETWEEN 200 AND 299")
    assert {row.doc_id for row in accepted_df.collect()} == {
        id_ for id_ in range(200, 300) if is_clean[id_]
    }
    assert len(rules.rules) == 2 and str(rules).endswith("keep otherwise")
    accepted_df.select("doc_id").explain()
    plan = capsys.readouterr().out
    assert plan.count("regexp_extract_all(coalesce(text") <= 1 + len(RATIO_COLUMNS)
    assert "Python" not in plan and "Arrow" not in plan


def test_uses_only_base_rules_without_labels_or_documents(spark):
    empty_labels_df = spark.createDataFrame([], "doc_id long, quality int")
    assert (
        learn_decision_list(
            create_documents_df(spark, [(1, generate_text(1, 30))]), empty_labels_df
        )
        == DecisionList()
    )
    assert DecisionList().judge(create_documents_df(spark, [])).collect() == []


def test_covering_learns_conjunction_and_single_condition_from_noisy_labels():
    rng = np.random.default_rng(0)
    train_features, test_features = (
        {name: rng.random(3_000) for name in "abcd"} for _ in range(2)
    )

    def get_true_labels(features):
        return (features["a"] > 0.6) & (features["b"] <= 0.5) | (features["c"] > 0.9)

    rules = learn_covering_rules(
        train_features, get_true_labels(train_features) ^ (rng.random(3_000) < 0.03)
    )
    predicted = np.any([rule.holds(test_features) for rule in rules], axis=0)
    assert (predicted == get_true_labels(test_features)).mean() > 0.99
    assert sum(len(rule.conditions) for rule in rules) <= 6
