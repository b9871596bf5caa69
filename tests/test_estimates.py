"""Tests comparing AUC estimates, bootstrap intervals and latency percentiles with exact results."""

import math
from collections import defaultdict

import numpy as np
import pytest

from driftwatch.functions.draws import draw
from driftwatch.operators.metrics import approximate_auc, roc_auc
from driftwatch.operators.resampling import resample_weights
from driftwatch.plans import evaluation, operations
from driftwatch.plans.evaluation_sql import HOLDOUT_AUC_SQL
from tests import brute_force
from tests.support import collect_by_key, read_table, run_sql


def test_auc_depends_only_on_the_order_of_scores(spark):
    labels = [int(i * i % 7 < 2 or i > 250) for i in range(300)]
    scores_df = spark.range(300).selectExpr(
        "int(id * id % 7 < 2 OR id > 250) AS income",
        """stack(4, 'plain', double(id DIV 3), 'squeezed', 0.5 + (id DIV 3) * 1e-15,
            'reversed', double(-(id DIV 3)), 'constant', 0.25D) AS (form, score)""",
    )
    base_auc = brute_force.auc(labels, [i // 3 for i in range(300)])
    expected = {
        "plain": base_auc,
        "squeezed": base_auc,
        "reversed": 1 - base_auc,
        "constant": 0.5,
    }
    assert dict(
        roc_auc(scores_df, ["form"]).select("form", "auc").collect()
    ) == pytest.approx(expected)


@pytest.mark.parametrize("folder", ["given_dir", "odd_dir"])
def test_auc_bounds_are_tight_and_contain_exact_value(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    actual = collect_by_key(
        evaluation.holdout_auc_approximate(spark, data_dir), "model_name", "version_no"
    )
    exact = {
        row[:2]: row for row in run_sql(HOLDOUT_AUC_SQL, data_dir)[1] if row[2] + row[3]
    }
    assert actual.keys() == exact.keys()
    for key, (*_, positives, negatives, _, auc) in exact.items():
        _, _, scored_rows, estimate, low, high = actual[key]
        assert scored_rows == positives + negatives
        if auc is None:
            assert (estimate, low, high) == (None, None, None)
        else:
            assert (
                low - 1e-12 <= auc <= high + 1e-12
                and low <= estimate <= high <= low + 0.0015
            )


def test_auc_bounds_stay_tight_when_most_scores_share_one_bin(spark):
    scores_df = spark.range(2000).selectExpr(
        "id",
        "'m' AS model",
        "int(id % 5 = 0 OR id > 1500) AS income",
        "IF(id % 4 = 0, id / 2000, 0.3 + (id DIV 2) * 1e-10) AS score",
    )
    actual = approximate_auc(scores_df, ["model"], "id", 0.002).first()
    exact = brute_force.auc(*zip(*scores_df.select("income", "score").collect()))
    assert (
        actual.auc_low - 1e-12
        <= exact
        <= actual.auc_high + 1e-12
        <= actual.auc_low + 0.002
    )


def test_resample_weights_are_independent_poisson_counts():
    draws = np.random.default_rng(0).integers(-(2**63), 2**63, 4000)
    original, *resamples = resample_weights(draws, 100)
    assert (original == 1).all()
    frequencies = np.bincount(np.ravel(resamples))[:4] / np.size(resamples)
    assert frequencies == pytest.approx(
        [1 / (math.e * math.factorial(k)) for k in range(4)], abs=0.003
    )
    assert np.abs(np.corrcoef(resamples) - np.eye(100)).max() < 0.08


def test_auc_gain_interval_matches_brute_force_bootstrap(spark, odd_dir, odd_rows):
    scores = defaultdict(dict)
    for row in odd_rows["holdout_scores"]:
        if row["model_name"] == "income_model" and row["score"] is not None:
            scores[row["example_id"]] |= {
                row["version_no"]: row["score"],
                "income": row["income"],
            }
    paired_scores = {
        example_id: row for example_id, row in scores.items() if 9 in row and 10 in row
    }
    draws = dict(spark.range(700).select("id", draw("id", 42, "resample")).collect())
    examples = np.array(
        [(row["income"], row[9], row[10]) for row in paired_scores.values()]
    )
    gains = []
    for weights in resample_weights(
        np.array([draws[example_id] for example_id in paired_scores]), 200
    ):
        labels, champion, challenger = np.repeat(examples, weights, axis=0).T
        gains.append(
            brute_force.auc(labels, challenger) - brute_force.auc(labels, champion)
        )
    low, high = np.percentile(gains[1:], [2.5, 97.5])

    actual = collect_by_key(evaluation.auc_gain_bootstrap(spark, odd_dir), "model_name")
    assert actual["income_model"][1:7] == pytest.approx(
        (9, 10, len(paired_scores), gains[0], low, high)
    )
    assert actual["income_model"].clears_gate == (low >= 0.005)
    assert not actual.keys() & {"third", "fifth"}


def test_latency_percentile_rank_error_is_within_half_a_percent(spark, given_dir):
    latencies = defaultdict(dict)
    for row in read_table(given_dir, "served_requests"):
        if row["latency_seconds"] is not None:
            day = row["finished_at"].date()
            latencies[day, row["endpoint"]][row["request_id"]] = row["latency_seconds"]
    result_df = operations.latency_percentiles_approximate(spark, given_dir)
    actual = collect_by_key(result_df, "event_date", "endpoint")
    assert actual.keys() == latencies.keys()
    for key, row in actual.items():
        values = sorted(latencies[key].values())
        assert (row.request_count, row.max_seconds) == (len(values), values[-1])
        for percentile in (50, 95, 99):
            min_rank = max(math.floor((percentile - 0.5) / 100 * len(values)), 1)
            max_rank = min(
                math.ceil((percentile + 0.5) / 100 * len(values)) + 1, len(values)
            )
            assert (
                values[min_rank - 1]
                <= row[f"p{percentile}_seconds"]
                <= values[max_rank - 1]
            )
