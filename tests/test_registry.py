"""Tests for model evaluation and promotion, including a missing champion or challenger."""

import json
from pathlib import Path

import pytest

from driftwatch.operators.comparison import COMPARISON_SCHEMA, apply_promotion_gate
from driftwatch.operators.forest import LEAF, Node
from driftwatch.operators.trees import Model
from driftwatch.plans import evaluation, promotion, scoring
from driftwatch.schema import STAGE_EVENTS_SCHEMA
from driftwatch.session import create_dataframe
from driftwatch.sources.registry import WritableRegistry
from tests.stated_results import BATCH_JOBS
from tests.support import assert_matches_sql, make_stage_events


def test_promotion_threshold_is_inclusive_and_applied_before_rounding(spark):
    comparisons = [(1, 0.0, 0.005), (1, 0.0, 0.0049999), (None, None, 0.6)]
    comparisons += [(1, None, 0.9), (1, 0.1, None)]
    columns = ("production_version", "production_auc", "staging_auc")
    df = create_dataframe(
        spark,
        (dict(zip(columns, comparison)) for comparison in comparisons),
        COMPARISON_SCHEMA,
    )
    decisions = [
        row.should_promote for row in apply_promotion_gate(df, 0.005).collect()
    ]
    assert decisions == [True, False, True, False, False]


def test_promotion_is_atomic_and_idempotent(spark, tables, workspace):
    events = make_stage_events(
        (1, "Production"), (2, "Production"), (3, "Staging"), (4, "Staging")
    )
    scores = [
        {
            "example_id": i,
            "model_name": "income_model",
            "version_no": v,
            "income": i,
            "score": s,
        }
        for i, v, s in [(0, 2, 0.5), (1, 2, 0.5), (0, 4, 0.1), (1, 4, 0.9)]
    ]
    data_dir = tables(stage_events=events, holdout_scores=scores)
    registry = WritableRegistry(workspace, data_dir)
    with pytest.raises(FileNotFoundError):
        promotion.apply_evaluations(registry)
    with pytest.raises(FileNotFoundError):
        promotion.apply_evaluation_record(registry)

    result = sorted(
        promotion.promote_challengers(spark, data_dir, workspace.path).collect()
    )
    stages_after = [row.stage_after for row in result]
    assert stages_after == ["Production", "Archived", "Staging", "Production"]
    assert promotion.apply_evaluations(registry) == 0
    *prior_events, archived, promoted = sorted(registry.events().collect())
    assert [event.asDict() for event in prior_events] == events
    assert (archived.version_no, promoted.version_no, promoted.run_id) == (
        2,
        4,
        "run-4",
    )
    assert archived.changed_at == promoted.changed_at > prior_events[-1].changed_at
    assert (
        len(list(Path(workspace.location("registry/stage_events")).glob("commit=*")))
        == 2
    )


def test_evaluation_saves_nothing_without_a_challenger(
    spark, tables, odd_rows, workspace
):
    data_dir = tables(
        **odd_rows | {"stage_events": make_stage_events((9, "Production"))}
    )
    assert evaluation.evaluate_challenger(spark, data_dir, workspace.path).isEmpty()
    assert not Path(workspace.location(evaluation.EVALUATION_FILE)).exists()


def test_promotes_first_challenger_from_saved_evaluation(
    spark, tables, odd_rows, workspace
):
    data_dir = tables(**odd_rows | {"stage_events": make_stage_events((10, "Staging"))})
    result_df = evaluation.evaluate_challenger(spark, data_dir, workspace.path)
    assert_matches_sql(result_df, BATCH_JOBS[evaluation.evaluate_challenger], data_dir)
    record = json.loads(
        Path(workspace.location(evaluation.EVALUATION_FILE)).read_text()
    )
    assert record == {"model_name": "income_model", **result_df.first().asDict()}
    registry = WritableRegistry(workspace, data_dir)
    assert registry.contenders("income_model") == (None, 10)
    assert promotion.apply_evaluation_record(registry) == 1
    assert registry.contenders("income_model") == (10, None)


@pytest.mark.parametrize(
    "job",
    [
        scoring.score_raw_records,
        scoring.replay_challenger,
        evaluation.evaluate_by_segment,
        evaluation.logloss_by_round,
    ],
)
def test_jobs_without_a_champion(spark, tables, odd_rows, job):
    data_dir = tables(**odd_rows | {"stage_events": make_stage_events((10, "Staging"))})
    assert_matches_sql(job(spark, data_dir), BATCH_JOBS[job], data_dir)


def test_registry_isolates_trees_by_model_name(spark, odd_dir, workspace):
    registry = WritableRegistry(workspace, odd_dir)
    served_model = registry.load("income_model", 9)
    registry.move(
        create_dataframe(
            spark,
            make_stage_events((8, "Archived"), model_name="Pilot/2"),
            STAGE_EVENTS_SCHEMA,
        )
    )
    pilot_model = Model({0: {0: Node(LEAF, leaf_value=0.5)}})
    assert registry.register("Pilot/2", pilot_model, "run") == 9
    assert (registry.load("income_model", 9), registry.load("Pilot/2", 9)) == (
        served_model,
        pilot_model,
    )
    with pytest.raises(LookupError, match="no saved trees"):
        registry.load("pilot/2", 9)


def test_rejects_tree_with_missing_node(odd_rows):
    nodes = [node for node in odd_rows["model_nodes"] if node["version_no"] == 9]
    model = Model.from_nodes(nodes)
    assert Model.from_nodes(model.nodes()) == model
    with pytest.raises(ValueError, match="lacks a node"):
        Model.from_nodes(node for node in nodes if node["node_no"] != 2)
