"""Tests for drift monitoring: p-values, edge cases, persisted results and what-if analysis."""

import json
import math
from datetime import date, datetime
from pathlib import Path
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from driftwatch.config import DEFAULT_SETTINGS
from driftwatch.functions import tails
from driftwatch.operators.distances import (
    compute_drift_statistics,
    compute_group_distances,
)
from driftwatch.operators.drift import with_drift_results
from driftwatch.operators.ordered import BLOCK
from driftwatch.operators.perturbation import perturb
from driftwatch.operators.sampling import sample_with_replacement
from driftwatch.operators.value_counts import (
    count_values,
    replicate_per_key,
    build_profile,
    merge_counts,
)
from driftwatch.plans import diagnosis, monitoring, what_if
from driftwatch.plans.diagnosis_sql import DAILY_KS_SQL
from driftwatch.plans.monitoring_sql import ALERTS_SQL
from driftwatch.schema import (
    FEATURE_TABLE_SCHEMA,
    INFERENCE_LOG_SCHEMA,
    MONITORED_FEATURES,
    MONITORED_NUMERIC,
)
from driftwatch.session import checkpoint, create_dataframe
from driftwatch.sources.alerts import FLAG_FILE, AlertLog, collect_by_check_time
from driftwatch.sources.feature_store import INFERENCES, FeatureStore
from driftwatch.sources.inputs import read_inputs
from tests.brute_force import scaled_wasserstein
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    collect_by_key,
    make_person_rows,
    read_table,
    run_sql,
)


def test_normal_tails_match_the_error_function(spark):
    z_scores_df = spark.range(-70, 71).selectExpr("id / 10 AS z")
    for z, p_value in z_scores_df.select(
        "z", tails.normal_two_sided_p_value(F.col("z"))
    ).collect():
        assert p_value == pytest.approx(
            math.erfc(abs(z) / math.sqrt(2)), rel=1e-11, abs=0
        )


def test_tails_match_published_critical_values(spark):
    critical_values = {
        1: 3.841459,
        2: 5.991465,
        5: 11.070498,
        100: 124.342113,
        2000: 2105.154236,
    }
    actual_df = spark.range(1).select(
        *(
            tails.chi_square_tail(F.lit(x), F.lit(dof))
            for dof, x in critical_values.items()
        ),
        tails.chi_square_tail(F.lit(0.0), F.lit(3)),
        *(
            tails.kolmogorov_tail(F.lit(x))
            for x in (1.358099, 0.827574, 0.5, 1e-4, 0.0)
        ),
    )
    expected = [0.05] * 5 + [1, 0.05, 0.5, 0.963945, 1, 1]
    assert list(actual_df.first()) == pytest.approx(expected, abs=2e-6)


@pytest.mark.parametrize("small_sample_tests", [False, True])
def test_detects_drift_for_changed_constants_but_not_identical_distributions(
    spark, small_sample_tests
):
    settings = DEFAULT_SETTINGS.changed(
        monitoring={"small_sample_tests": small_sample_tests}
    ).monitoring
    generators = {"age": lambda i: 20 + i % 50, "race": lambda i: "abc"[i % 3]}
    reference_df = create_dataframe(
        spark, make_person_rows(150, **generators), FEATURE_TABLE_SCHEMA
    )
    current_df = create_dataframe(
        spark,
        make_person_rows(300, **generators, sex="Male", capital_gain=9),
        INFERENCE_LOG_SCHEMA,
    )
    check = monitoring.measure_drift(reference_df, current_df, settings).first()
    assert [f.feature for f in check.features if f.drifted] == ["capital_gain", "sex"]
    assert {f.result for f in check.features if not f.drifted} == {
        float(small_sample_tests)
    }
    assert (check.drift_score, check.drift_detected) == (0.153846, True)
    distance_metrics = {"wasserstein", "jensen_shannon"}
    expected = {"ks", "chi_square", "z"} if small_sample_tests else distance_metrics
    assert {f.test_name for f in check.features} == expected


def test_scores_only_shared_features_and_threshold_is_exclusive(spark):
    settings = DEFAULT_SETTINGS.changed(monitoring={"drift_threshold": 0.5}).monitoring
    reference_df = create_dataframe(
        spark, make_person_rows(10), FEATURE_TABLE_SCHEMA
    ).select("age", "sex", "race", "income")
    current_df = create_dataframe(
        spark, make_person_rows(10, sex="Male"), INFERENCE_LOG_SCHEMA
    ).drop("race")
    check = monitoring.measure_drift(reference_df, current_df, settings).first()
    assert (check.total_columns, check.drift_score, check.drift_detected) == (
        2,
        0.5,
        False,
    )


def test_drift_check_writes_report_unless_empty_and_overwrites_on_rerun(
    spark, tables, workspace
):
    report_path = Path(workspace.location("reports/drift_2025-05-01.json"))
    empty_check_df = monitoring.drift_check(
        spark, tables(reference_snapshot=make_person_rows(9)), workspace.path
    )
    assert (
        empty_check_df.first() == (0.0, False, 0, 0, 0.15, 7, 0, 9)
        and not report_path.exists()
    )

    data_dir = tables(
        reference_snapshot=make_person_rows(9),
        inference_log=make_person_rows(4, sex="Male"),
    )
    monitoring.drift_check(spark, data_dir, workspace.path)
    results = {
        entry["feature"]: entry
        for entry in json.loads(report_path.read_text())["features"]
    }
    assert results.keys() == set(MONITORED_FEATURES) and results["sex"]["drifted"]
    assert results["sex"]["result"] == pytest.approx(math.sqrt(math.log(2)))
    stored_df = monitoring.drift_checks_table(workspace).read()
    assert stored_df.select("run_date", "current_rows").collect() == [
        (date(2025, 5, 1), 4)
    ]


def test_missing_snapshot_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="reference_snapshot"):
        monitoring.drift_check(spark, str(tmp_path))


@pytest.mark.parametrize(
    ("job", "row_count"),
    [
        (monitoring.drift_column_report, 13),
        (monitoring.drift_history, 403),
        (diagnosis.drift_production_only, 26),
        (diagnosis.train_test_drift, 15),
    ],
)
def test_reports_list_every_feature_even_for_empty_tables(
    spark, empty_dir, job, row_count
):
    result_df = job(spark, empty_dir).select("distance", "drifted")
    assert result_df.collect() == [(None, False)] * row_count


def test_backfill_overwrites_only_dates_in_range(spark, tables, workspace):
    for history_days, log_row_count in ((2, 3), (0, 5)):
        settings = DEFAULT_SETTINGS.changed(monitoring={"history_days": history_days})
        data_dir = tables(
            reference_snapshot=make_person_rows(9),
            inference_log=make_person_rows(log_row_count),
        )
        monitoring.drift_history(spark, data_dir, workspace.path, settings)
    stored_df = (
        monitoring.drift_history_table(workspace).read().filter("feature = 'age'")
    )
    assert [row.current_values for row in sorted(stored_df.collect())] == [3, 3, 5]


def test_emits_one_alert_per_drifted_check_across_reruns(spark, given_dir, workspace):
    earlier_settings = DEFAULT_SETTINGS.changed(
        monitoring={"as_of": datetime(2025, 4, 25), "history_days": 3}
    )
    assert (
        monitoring.drift_alerts(
            spark, given_dir, workspace.path, earlier_settings
        ).count()
        > 0
    )
    alerts_df = monitoring.drift_alerts(spark, given_dir, workspace.path)
    assert_matches_sql(alerts_df.drop("report_path"), ALERTS_SQL, given_dir)
    rows = sorted(alerts_df.collect())
    assert rows == sorted(AlertLog(workspace).requests.read().collect())
    for row in rows:
        assert (
            json.loads(Path(row.report_path).read_text())["drift_score"]
            == row.drift_score
        )
    latest_report = Path(rows[-1].report_path).read_text()
    monitoring.drift_check(spark, given_dir, workspace.path)
    assert Path(rows[-1].report_path).read_text() == latest_report
    assert Path(workspace.location(FLAG_FILE)).read_text().splitlines() == [
        f"drift_score={rows[-1].drift_score}",
        f"triggered_at={rows[-1].triggered_at.isoformat()}",
        f"report_path={rows[-1].report_path}",
    ]


def test_no_alert_or_flag_file_without_drift(spark, tables, workspace):
    data_dir = tables(
        reference_snapshot=make_person_rows(9),
        inference_log=make_person_rows(4, sex="Male"),
    )
    assert monitoring.drift_alerts(spark, data_dir, workspace.path).isEmpty()
    assert not Path(workspace.location(FLAG_FILE)).exists()


def test_group_distances_match_for_shared_and_replicated_reference(spark, odd_dir):
    reference_df, log_df = read_inputs(
        spark, odd_dir, "reference_snapshot", "inference_log"
    ).values()
    reference_counts = count_values(reference_df, MONITORED_FEATURES)
    bucketed_df = log_df.withColumn("part", F.expr("int(log2(inference_id + 1))"))
    current_counts = count_values(bucketed_df, MONITORED_FEATURES, ["part"])
    merged_counts = merge_counts(
        replicate_per_key(reference_counts, "part", range(12), "int"),
        current_counts,
        ["part"],
    )
    columns = (
        "part",
        "feature",
        "current_rows",
        "current_values",
        "wasserstein",
        "jensen_shannon",
    )
    expected_df = compute_drift_statistics(merged_counts, ["part"]).filter(
        "current_rows > 0"
    )
    actual_df = compute_group_distances(reference_counts, current_counts, "part")
    assert_same_rows(
        actual_df.select(*columns).collect(), expected_df.select(*columns).collect()
    )


@pytest.mark.parametrize("folder", ["given_dir", "odd_dir"])
def test_histogram_ks_underestimates_by_at_most_one_bin(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    exact = {row[:4]: row[4] for row in run_sql(DAILY_KS_SQL, data_dir)[1]}
    estimates = {
        row[:4]: row[4]
        for row in diagnosis.drift_approximate(spark, data_dir).collect()
    }
    assert estimates.keys() == exact.keys()
    assert all(-1e-12 <= exact[key] - estimates[key] <= 0.015 for key in exact)


def test_detection_limit_matches_linear_search(spark, tables, empty_dir):
    reference_rows = make_person_rows(
        60, age=lambda i: 20 + i, capital_gain=lambda i: i**2, hours_per_week=9
    )
    reference_rows[0]["capital_loss"] = 4000
    # As capital_gain is shifted, its distance to the reference decreases before it increases.
    test_rows = make_person_rows(
        120,
        age=lambda i: 20 + i // 2,
        capital_gain=lambda i: (i // 2) ** 2 - 70 + i % 7,
    )
    test_rows[0]["capital_loss"] = test_rows[1]["capital_loss"] = 3000
    data_dir = tables(reference_snapshot=reference_rows, features_test=test_rows)
    limits = collect_by_key(what_if.drift_detection_limit(spark, data_dir), "feature")
    assert limits.keys() == set(MONITORED_NUMERIC)
    for feature, actual in limits.items():
        reference_values, test_values = (
            np.array([row[feature] for row in rows])
            for rows in (reference_rows, test_rows)
        )
        distances = [
            scaled_wasserstein(reference_values, test_values + shift)
            for shift in range(400)
        ]
        min_shift = next(
            shift for shift, distance in enumerate(distances) if distance >= 0.1
        )
        assert actual[1:] == pytest.approx(
            (min_shift, distances[0], distances[min_shift])
        )
    assert (
        limits["capital_gain"].min_shift > 140
        and limits["hours_per_week"].min_shift == 0
    )
    assert what_if.drift_detection_limit(spark, empty_dir).isEmpty()


def test_sensitivity_matches_perturbed_data_and_increases_with_noise_factor(
    spark, given_dir
):
    rows = collect_by_key(
        what_if.drift_sensitivity(spark, given_dir), "noise_factor", "feature"
    )
    scores = [rows[factor, "age"].drift_score for factor in (0, 0.1, 0.3, 0.5, 1)]
    assert len(rows) == 65 and scores == sorted(scores) and scores[0] < 0.15 < scores[2]
    reference_rows = read_table(given_dir, "reference_snapshot")
    perturbed_rows = what_if.perturb_numerics(spark, given_dir).collect()
    for feature in MONITORED_NUMERIC:
        expected = scaled_wasserstein(
            [r[feature] for r in reference_rows], [r[feature] for r in perturbed_rows]
        )
        assert rows[0.3, feature].distance == pytest.approx(expected)


@pytest.mark.parametrize(("noise_factor", "draws"), [(0.3, 500), (0, None)])
def test_simulated_traffic_triggers_retraining_request_only_with_noise(
    spark, given_dir, workspace, noise_factor, draws
):
    reference_df, test_df = read_inputs(
        spark, given_dir, "reference_snapshot", "features_test"
    ).values()
    sample_df = checkpoint(sample_with_replacement(test_df, "row_id", draws, seed=42))
    # The traffic is synthetic, so it has no predictions.
    null_prediction_columns = dict.fromkeys(
        ["prediction", "prediction_proba", "model_version"], F.lit(None)
    )
    traffic_df = perturb(sample_df, "draw_no", [noise_factor], 42).withColumns(
        null_prediction_columns
    )
    store = FeatureStore(workspace)
    settings = DEFAULT_SETTINGS.monitoring
    store.log_inferences(traffic_df, ["draw_no"], settings.as_of)
    check = monitoring.check_and_alert(
        reference_df, store.read(INFERENCES), workspace, settings
    )
    assert check["current_rows"] == (draws or test_df.count())
    assert check["drift_score"] > 0.8 if noise_factor else not check["drift_detected"]
    retraining_requests = collect_by_check_time(AlertLog(workspace).requests)
    assert list(retraining_requests) == [settings.as_of] * bool(noise_factor)


def test_reports_respect_small_sample_tests_setting(spark, tables):
    # The change exceeds the distance threshold but is not significant with so few rows.
    data_dir = tables(
        reference_snapshot=make_person_rows(4, sex=lambda i: ["Male", "Female"][i % 2]),
        inference_log=make_person_rows(4, sex=lambda i: "Male" if i else "Female"),
    )
    for small_sample_tests in (False, True):
        overrides = {"small_sample_tests": small_sample_tests, "history_days": 0}
        settings = DEFAULT_SETTINGS.changed(monitoring=overrides)
        drifted_dfs = [
            monitoring.drift_column_report(spark, data_dir, settings).filter("drifted"),
            monitoring.drift_history(spark, data_dir, settings=settings).filter(
                "drifted"
            ),
            monitoring.drift_episodes(spark, data_dir, settings),
        ]
        assert [df.count() for df in drifted_dfs] == [int(not small_sample_tests)] * 3


def test_numeric_feature_stored_as_string_is_compared_numerically(spark):
    rows = make_person_rows(40, age=lambda i: 20 + i)
    reference_df = create_dataframe(spark, rows, "age int")
    log_df = create_dataframe(spark, rows, "logged_at timestamp_ntz, age int")
    string_age_df = log_df.withColumn("age", F.col("age").cast("string"))
    (age_drift,) = (
        monitoring.measure_drift(
            reference_df, string_age_df, DEFAULT_SETTINGS.monitoring
        )
        .first()
        .features
    )
    assert (age_drift.test_name, age_drift.result) == ("wasserstein", 0.0)


def test_score_drift_matches_brute_force_wasserstein(spark, tables):
    rng = Random(8)
    generators = {
        "spread": lambda day: rng.betavariate(1 + day / 4, 3),
        "crowded": lambda day: 0.5 + rng.randint(-40, 40) * 2**-22,
        "tied": lambda day: rng.choice((0.0, -0.0, 0.5, 1.0, 2**-149, -3.0, 1e6)),
        "constant": lambda day: 0.3,
    }
    scores = {
        (version, day): np.float32(
            [generate_score(day) for _ in range(rng.choice((1, 30, 400)))]
        ).tolist()
        for version, generate_score in generators.items()
        for day in (1, 2, 3, 9, 10, 18)
    }
    rows = [
        {
            "model_version": version,
            "logged_at": datetime(2025, 4, day),
            "prediction_proba": score,
        }
        for (version, day), daily_scores in scores.items()
        for score in (*daily_scores, None)
    ]
    expected = []
    for (version, day), current in scores.items():
        previous_week = (scores.get((version, day - lag), []) for lag in range(1, 8))
        baseline = [score for daily_scores in previous_week for score in daily_scores]
        if baseline:
            expected.append(
                (version, day, len(baseline), scaled_wasserstein(baseline, current))
            )
    actual_df = diagnosis.prediction_drift(spark, tables(inference_log=rows))
    actual_df = actual_df.select(
        "model_version", F.day("event_date"), "baseline_rows", "distance"
    )
    assert_same_rows(actual_df.collect(), expected)


def test_compares_arbitrary_tables_with_double_and_string_columns(spark):
    reference_df = spark.range(60).selectExpr("id / 7 AS price", "'open' AS status")
    current_df = spark.range(90).selectExpr(
        "IF(id = 0, double('NaN'), id / 9) price", "'open' status"
    )
    profile_df = build_profile(reference_df, current_df, reference_df.columns)
    assert max(size for _, size in profile_df.groupBy(BLOCK).count().collect()) < 10
    results = collect_by_key(
        with_drift_results(compute_drift_statistics(profile_df)), "feature"
    )
    distance = scaled_wasserstein(np.arange(60) / 7, np.arange(1, 90) / 9)
    assert (
        results["price"].result == pytest.approx(distance) and results["price"].drifted
    )
    assert (results["status"].result, results["status"].drifted) == (0.0, False)
