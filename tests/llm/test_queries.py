"""Tests for the corpus queries on the sample tables."""

import os
from pathlib import Path

import pytest

from driftwatch.llm import queries, queries_sql
from tests.support import assert_matches_sql, collect_by_key, read_table, run_sql

DATA_DIR = str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.quality_verdicts, queries_sql.BASE_STATISTICS_SQL),
        (queries.repeated_windows, queries_sql.REPEATED_WINDOWS_SQL),
        (queries.language_model_scores, queries_sql.UNIGRAM_SCORES_SQL),
    ],
    ids=["statistics", "windows", "unigrams"],
)
def test_columns_match_reference_sql(spark, query, sql):
    columns, _ = run_sql(f"SELECT * FROM ({sql}) LIMIT 0", DATA_DIR)
    assert_matches_sql(query(spark, DATA_DIR).select(*dict(columns)), sql, DATA_DIR)


def test_predicts_quality_of_held_out_documents(spark, given_dir):
    scores = collect_by_key(queries.score_document_quality(spark, given_dir), "doc_id")
    held_out = [
        row for row in read_table(given_dir, "labels") if scores[row["doc_id"]].held_out
    ]
    for quality in (0, 1):
        predicted = [
            scores[row["doc_id"]].predicted
            for row in held_out
            if row["quality"] == quality
        ]
        assert predicted.count(quality) >= 0.9 * len(predicted) > 0


def test_predicts_language_of_held_out_documents(spark):
    predictions = collect_by_key(
        queries.predict_document_languages(spark, DATA_DIR), "doc_id"
    )
    held_out = [
        row
        for row in read_table(DATA_DIR, "documents")
        if predictions[row["doc_id"]].held_out
    ]
    num_correct = sum(
        predictions[row["doc_id"]].lang_pred == row["lang"] for row in held_out
    )
    assert num_correct >= 0.97 * len(held_out) > 0
