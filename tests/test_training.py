"""Tests for training, tuning and the end-to-end pipeline. Small models keep the tests fast."""

import json
from dataclasses import replace
from pathlib import Path

import pytest

from driftwatch.config import DEFAULT_SETTINGS
from driftwatch.operators import trees
from driftwatch.operators.trees import Model, score
from driftwatch.plans import retraining, training
from driftwatch.schema import FEATURES
from driftwatch.sources.alerts import AlertLog
from driftwatch.sources.inputs import read_input
from driftwatch.sources.registry import WritableRegistry
from driftwatch.sources.run_log import RunLog
from tests import brute_force
from tests.support import (
    TINY_MODEL_SETTINGS,
    add_file,
    collect_by_key,
    make_source_batch,
    make_person_rows,
)

SMALL_MODEL_SETTINGS = DEFAULT_SETTINGS.changed(
    model={"n_estimators": 8, "max_depth": 4}
)


def test_trained_model_is_accurate_logged_and_registered(spark, given_dir, workspace):
    predictions = collect_by_key(
        training.train_classifier(
            spark, given_dir, workspace.path, SMALL_MODEL_SETTINGS
        ),
        "row_id",
    )
    auc = brute_force.auc(
        *zip(*((row.income, row.prediction_proba) for row in predictions.values()))
    )
    accuracy = sum(row.prediction == row.income for row in predictions.values()) / len(
        predictions
    )
    assert auc >= 0.81 and accuracy >= 0.78

    run_log = RunLog(workspace)
    registry = WritableRegistry(workspace, given_dir)
    log_entries = collect_by_key(run_log.read(), "key")
    keys = ("test_auc", "test_accuracy", "train_rows", "test_rows", "max_depth")
    assert [log_entries[key].number for key in keys] == pytest.approx(
        [auc, accuracy, 6400, 1600, 4]
    )
    run_id = log_entries["seed"].run_id
    confusion_matrix = json.loads(
        Path(run_log.location(run_id, "confusion_matrix.json")).read_text()
    )
    assert confusion_matrix["true_positives"] == sum(
        row.income and row.prediction for row in predictions.values()
    )

    input_events_df = read_input(spark, given_dir, "stage_events")
    version = (
        input_events_df.filter("model_name = 'income_model'")
        .agg({"version_no": "max"})
        .first()[0]
        + 1
    )
    new_events = sorted(registry.events().subtract(input_events_df).collect())
    assert [(e.version_no, e.stage, e.run_id) for e in new_events] == [
        (version, "None", run_id),
        (version, "Staging", run_id),
    ]
    reloaded_model = registry.load("income_model", version)
    rescored_df = score(
        read_input(spark, given_dir, "features_test"), {"p": reloaded_model}
    )
    assert all(
        predictions[row.row_id][2::2] == (row.p, str(version))
        for row in rescored_df.collect()
    )
    assert workspace.reference_snapshot.read().count() == 5000


def test_importances_sum_to_one_and_favour_predictive_features(spark, given_dir):
    rows = training.feature_importance(
        spark, given_dir, settings=SMALL_MODEL_SETTINGS
    ).collect()
    importances = {row.feature: row.importance for row in rows}
    assert importances.keys() == set(FEATURES) and sum(
        importances.values()
    ) == pytest.approx(1)
    assert (
        importances["marital_status"] + importances["relationship"]
        > importances["race"] + importances["sex"]
    )
    ranked_rows = sorted(rows, key=lambda row: (row.importance, row.feature))
    assert [row.importance_rank for row in ranked_rows] == list(range(1, 15))


def test_single_training_row_produces_model_without_splits(spark, tables):
    importance_df = training.feature_importance(
        spark, tables(features_train=make_person_rows(1)), settings=SMALL_MODEL_SETTINGS
    )
    assert {row.importance for row in importance_df.collect()} == {0.0}


def test_tuning_logs_each_run_and_saves_best_model(spark, given_dir, workspace):
    param_grid = {"tree_counts": (4, 8), "depths": (3, 4)}
    trials = training.tune_classifier(
        spark, given_dir, workspace.path, **param_grid
    ).collect()
    assert len(trials) == 4 and all(row[3:5] == (5120, 1280) for row in trials)
    assert min(row.validation_auc for row in trials) >= 0.80
    [best_trial] = [row for row in trials if row.is_best]
    assert best_trial.validation_auc == max(row.validation_auc for row in trials)
    run_log = RunLog(workspace)
    run_id_by_auc = dict(
        run_log.read()
        .filter("key = 'validation_auc'")
        .select("number", "run_id")
        .collect()
    )
    assert run_id_by_auc.keys() == {row.validation_auc for row in trials}
    model_json = Path(
        run_log.location(run_id_by_auc[best_trial.validation_auc], "model.json")
    ).read_text()
    assert (
        len(Model.from_nodes(json.loads(model_json)).trees) == best_trial.n_estimators
    )
    runs = training.list_training_runs(spark, workspace.path).collect()
    (best_run,) = (run for run in runs if run.metrics["is_best"])
    assert best_run.metrics["validation_auc"] == best_trial.validation_auc
    assert best_run.parameters["max_depth"] == str(best_trial.max_depth)


def test_pipeline_resumes_and_reruns_only_changed_stages(
    spark, tables, workspace, monkeypatch
):
    data_dir = tables(
        census_source=make_source_batch(1) + make_source_batch(2, oldest=120)
    )
    original_register = WritableRegistry.register

    def register_then_fail(*args):
        original_register(*args)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(WritableRegistry, "register", register_then_fail)
        retraining.retrain_end_to_end(
            spark, data_dir, workspace.path, TINY_MODEL_SETTINGS
        )

    def rerun(settings, stage=None):
        stages_df = retraining.rerun_changed_stages(
            spark, data_dir, workspace.path, settings, stage
        )
        return {
            row.stage: row.changed for row in stages_df.collect() if row.action == "ran"
        }

    assert list(rerun(TINY_MODEL_SETTINGS)) == ["train", "evaluate", "promote"]
    summary = retraining.retrain_end_to_end(
        spark, data_dir, workspace.path, TINY_MODEL_SETTINGS
    ).first()
    assert summary[:7] + summary[8:] == (160, 1, 1, 64, 16, "1", "none", 0.0, True, "1")
    assert summary.staging_auc > 0.85
    assert rerun(TINY_MODEL_SETTINGS) == {}

    updated_settings = TINY_MODEL_SETTINGS.changed(
        model={"max_depth": 3}, promotion={"min_auc_improvement": 0.5}
    )
    assert rerun(updated_settings) == {
        "train": ["max_depth"],
        "evaluate": ["min_auc_improvement", "train"],
        "promote": ["evaluate"],
    }
    assert WritableRegistry(workspace, data_dir).contenders("income_model") == (1, 2)
    add_file(data_dir, "census_source", make_source_batch(4, oldest=130))
    assert rerun(updated_settings) == {"ingest": ["deliveries"], "validate": ["ingest"]}
    workspace.released.replace(workspace.raw.read())
    assert rerun(updated_settings) == {"validate": ["outputs"]}
    add_file(data_dir, "census_source", make_source_batch(3))
    assert rerun(updated_settings, "ingest") == {"ingest": ["deliveries"]}
    assert rerun(updated_settings, "validate") == {"validate": ["ingest"]}


def test_pipeline_stops_when_no_batch_passes_validation(
    spark, tables, odd_rows, workspace
):
    data_dir = tables(
        census_source=make_source_batch(1, oldest=120),
        stage_events=odd_rows["stage_events"],
    )
    summary = retraining.retrain_end_to_end(spark, data_dir, workspace.path).first()
    assert summary == (80, 0, 1, 0, 0, None, "9", None, None, False, "9")
    with pytest.raises(RuntimeError, match="before build_features"):
        retraining.rerun_changed_stages(spark, data_dir, workspace.path, stage="train")


def test_drift_alert_triggers_retraining_once(spark, given_dir, workspace):
    summary = retraining.retrain_on_drift(
        spark, given_dir, workspace.path, SMALL_MODEL_SETTINGS
    ).first()
    assert summary.drift_detected and summary.retrained and summary.staging_auc >= 0.75
    assert summary.train_rows + summary.test_rows == workspace.released.read().count()
    assert summary.promoted == (summary.staging_auc - summary.production_auc >= 0.005)
    assert 0 <= summary.drift_score_after <= 1
    event_count = WritableRegistry(workspace, given_dir).events().count()
    assert (
        retraining.retrain_on_drift(
            spark, given_dir, workspace.path, TINY_MODEL_SETTINGS
        ).first()
        == summary
    )
    assert WritableRegistry(workspace, given_dir).events().count() == event_count
    assert AlertLog(workspace).alerts.read().count() == 1


def test_retraining_is_skipped_without_drift(spark, tables, workspace):
    rows = make_person_rows(40)
    data_dir = tables(reference_snapshot=rows, inference_log=rows, census_raw=rows)
    summary = retraining.retrain_on_drift(spark, data_dir, workspace.path).first()
    assert summary == (0.0, False, False, None, None, None, None, None, False, None)
    assert {path.name for path in Path(workspace.path).iterdir()} == {
        "reports",
        "drift_checks",
    }
