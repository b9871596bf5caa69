"""Tests for the subword classifier and language identifier on held-out texts."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from driftwatch.llm.examples import sample_labelled_texts
from driftwatch.llm.language_id import SpectrumFeaturizer, train_language_model
from driftwatch.llm.quality_classifier import (
    TrainingConfig,
    SubwordFeaturizer,
    train_classifier,
)
from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_documents,
    generate_text,
    with_clashing_columns,
)

# Syllables for three synthetic languages.
LANGUAGE_SYLLABLES = {
    "aa": "ka lo mi ne su tra",
    "bb": "ka ush el dor zi ne",
    "cc": "да ни ко ша ру",
}


def create_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int")


def test_subword_classifier_separates_three_classes_with_sharded_training(spark):
    syllables = list(LANGUAGE_SYLLABLES.values())
    texts = [
        (id_, generate_text(id_, 10 + id_ % 40, syllables[id_ % 3]))
        for id_ in range(300)
    ]
    docs_df = with_clashing_columns(
        create_documents_df(spark, texts + make_edge_case_documents()),
        "probabilities",
        "quality",
    )
    labels = [(id_, id_ % 3) for id_ in range(200)]
    labels += [(1, 1), (2, None), (None, 0), (3, 7), (9001, 1)]
    config = TrainingConfig(min_steps=500, shard_bytes=20_000)
    classifier = train_classifier(
        docs_df, create_labels_df(spark, labels), classes=3, descent=config
    )
    rows = classifier.score(docs_df).collect()
    assert len(rows) == 300 + len(make_edge_case_documents())
    assert all(sum(row.probabilities) == pytest.approx(1) for row in rows)
    held_out = [row for row in rows if row.doc_id in range(200, 300)]
    assert all(row.probabilities[row.doc_id % 3] > 0.5 for row in held_out)

    batch = pa.array([text for _, text in texts[:5]] + ["", "a"])
    unbatched = [
        classifier.probabilities(batch[i : i + 1])[0] for i in range(len(batch))
    ]
    assert np.allclose(classifier.probabilities(batch), unbatched)


def test_features_are_words_word_bigrams_and_char_ngrams():
    feature_groups = SubwordFeaturizer().rows(pa.array(["né\n abc"]))
    # Character 3-, 4- and 5-grams: " né", "né ", " ab", "abc", "bc "; " né ", " abc", "abc "; " abc ".
    assert [np.count_nonzero(rows) for rows, _ in feature_groups] == [2 + 1, 1, 5, 3, 1]
    _, (bigrams, _), *_ = SubwordFeaturizer().rows(pa.array(["a a b b"]))
    assert bigrams[0] == bigrams[2] != bigrams[1]


def test_empty_training_set_gives_uniform_probabilities(spark):
    classifier = train_classifier(
        create_documents_df(spark, []), create_labels_df(spark, [])
    )
    assert classifier.score(
        create_documents_df(spark, [(1, "text")])
    ).first().probabilities == [0.5, 0.5]
    assert classifier.score(create_documents_df(spark, [])).collect() == []


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    docs = [(id_, str(id_)) for id_ in range(500)] * 2
    labels_df = create_labels_df(spark, [(id_, 1) for id_, _ in docs])
    first_df, second_df = (
        sample_labelled_texts(
            create_documents_df(spark, docs, n), labels_df, "quality", 20
        )
        for n in (1, 5)
    )
    assert len(sample := sorted(first_df.collect())) == 20 and sample == sorted(
        second_df.collect()
    )


def test_language_id_on_held_out_texts_and_texts_without_letters(spark):
    languages = ["aa"] * 7 + ["bb", "bb", "cc"]
    texts = [
        (id_, generate_text(id_, 8 + id_ % 60, LANGUAGE_SYLLABLES[languages[id_ % 10]]))
        for id_ in range(400)
    ]
    edge_cases = [
        (400, "12 + 3 = 15 …"),
        (409, generate_text(1, 20, LANGUAGE_SYLLABLES["cc"]).upper()),
        *make_edge_case_documents(),
    ]
    label = F.when(
        F.col("doc_id").between(0, 299), F.lit(languages)[F.col("doc_id") % 10]
    )
    labelled_df = create_documents_df(spark, texts + edge_cases).withColumn(
        "lang", label
    )
    docs_df = with_clashing_columns(labelled_df, "score", "name")
    model = train_language_model(docs_df, max_examples=150, landmarks=30)
    rows = model.predict(docs_df).collect()
    assert model.languages == ("aa", "bb", "cc") and all(
        0 <= row.score <= 1 for row in rows
    )
    assert all(
        r.lang_pred == languages[r.doc_id % 10]
        for r in rows
        if r.doc_id in [*range(400), 409]
    )
    undetermined = {row.doc_id: row.score for row in rows if row.lang_pred == "und"}
    assert undetermined == dict.fromkeys([400, 9001, 9002, 9003, None], 0)


def test_matches_exact_kernel_ridge_regression_when_all_texts_are_landmarks(spark):
    examples = [
        (generate_text(seed, 4, LANGUAGE_SYLLABLES[lang]), lang)
        for seed in range(4)
        for lang in LANGUAGE_SYLLABLES
    ]
    held_out = [
        generate_text(9, 5, syllables) for syllables in LANGUAGE_SYLLABLES.values()
    ]

    def compute_kernel_matrix(texts):
        def get_ngrams(text):
            return {
                f" {text} "[i : i + n] for n in (1, 2) for i in range(len(text) + 3 - n)
            }

        pairs = [
            [(get_ngrams(text), get_ngrams(train_text)) for train_text, _ in examples]
            for text in texts
        ]
        return np.array(
            [[len(a & b) / (len(a) * len(b)) ** 0.5 for a, b in row] for row in pairs]
        )

    targets = [
        [1 if lang == label else -1 for lang in LANGUAGE_SYLLABLES]
        for _, label in examples
    ]
    dual_coef = np.linalg.solve(
        compute_kernel_matrix([text for text, _ in examples])
        + 0.1 * np.eye(len(examples)),
        targets,
    )
    docs_df = spark.createDataFrame(examples, "text string, lang string")
    model = train_language_model(
        docs_df, ridge=0.1, spectrum=SpectrumFeaturizer(longest=2, bits=20)
    )
    assert np.allclose(
        model.regressions(pa.array(held_out)),
        compute_kernel_matrix(held_out) @ dual_coef,
        atol=1e-4,
    )


def test_language_is_undetermined_without_training_labels(spark):
    docs_df = create_documents_df(spark, [(1, "text")]).withColumn("lang", F.lit(None))
    assert train_language_model(docs_df).predict(docs_df).first().lang_pred == "und"
    assert (
        train_language_model(docs_df.limit(0)).predict(docs_df.limit(0)).collect() == []
    )
