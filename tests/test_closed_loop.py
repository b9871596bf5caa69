"""End-to-end tests where jobs consume each other's output through a shared data directory."""

import json
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException

from driftwatch.operators.answers import with_telemetry
from driftwatch.operators.trees import score
from driftwatch.plans import features, monitoring, operations, promotion, retraining
from driftwatch.session import create_dataframe
from driftwatch.sources.alerts import AlertLog, collect_by_check_time
from driftwatch.sources.inputs import read_input
from driftwatch.sources.registry import Registry
from driftwatch.sources.workspace import Workspace
from driftwatch.streaming import inference_log, lifecycle, serving
from tests.support import (
    PERSON,
    TINY_MODEL_SETTINGS,
    add_file,
    collect_by_key,
    make_source_batch,
    make_person_rows,
)


def stop(*_):
    raise InterruptedError("stopped by the test")


def make_requests(received_at, request_ids, endpoint="/predict"):
    """Build synthetic requests that set only age, leaving other features at their defaults."""
    envelope = {"received_at": received_at, "endpoint": endpoint}
    return [
        {**envelope, "request_id": i, "body": json.dumps({"age": 20 + i % 9})}
        for i in request_ids
    ]


def test_promoted_model_is_served_and_monitored(spark, tables):
    data_dir = tables(census_source=make_source_batch(1))
    assert (
        retraining.retrain_end_to_end(spark, data_dir, data_dir, TINY_MODEL_SETTINGS)
        .first()
        .promoted
    )
    assert (
        collect_by_key(promotion.model_info(spark, data_dir), "stage")[
            "Production"
        ].model_version
        == "1"
    )

    add_file(
        data_dir, "predict_requests", make_requests(datetime(2025, 4, 2), range(5))
    )
    add_file(
        data_dir, "predict_requests", make_requests(datetime(2025, 4, 29), range(5, 35))
    )
    responses = serving.serve_predictions_stream(spark, data_dir, data_dir).collect()
    assert {(row.status_code, row.model_version) for row in responses} == {(200, "1")}

    drift_result = monitoring.drift_check(spark, data_dir, data_dir).first()
    assert (
        drift_result.drift_detected,
        drift_result.current_rows,
        drift_result.reference_rows,
    ) == (True, 30, 64)
    _, window_df = monitoring.read_reference_and_window(
        spark, data_dir, TINY_MODEL_SETTINGS
    )
    plan = window_df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(event_date" in plan


def test_retraining_resumes_even_if_new_baseline_shows_no_drift(
    spark, tables, monkeypatch
):
    reference_rows = make_person_rows(80, workclass="Private")
    drifted_rows = make_person_rows(80, age=25)
    data_dir = tables(
        reference_snapshot=reference_rows,
        inference_log=drifted_rows,
        census_raw=drifted_rows,
    )

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(retraining, "evaluate", stop)
        retraining.retrain_on_drift(spark, data_dir, data_dir, TINY_MODEL_SETTINGS)
    retry_settings = TINY_MODEL_SETTINGS.changed(
        monitoring={"as_of": datetime(2025, 5, 2, 9, 30)}
    )
    summary = retraining.retrain_on_drift(
        spark, data_dir, data_dir, retry_settings
    ).first()
    assert (summary.drift_detected, summary.retrained, summary.promoted) == (
        False,
        True,
        True,
    )
    assert {
        row.version_no for row in read_input(spark, data_dir, "stage_events").collect()
    } == {1}


def test_second_alert_on_unchanged_data_trains_new_version(spark, tables, workspace):
    reference_rows = make_person_rows(80, workclass="Private")
    drifted_rows = make_person_rows(80, age=25)
    data_dir = tables(
        reference_snapshot=reference_rows,
        inference_log=drifted_rows,
        census_raw=drifted_rows,
    )
    outcomes = []
    for day in (1, 2):
        settings = TINY_MODEL_SETTINGS.changed(
            monitoring={"as_of": datetime(2025, 5, day)}
        )
        row = retraining.retrain_on_drift(
            spark, data_dir, workspace.path, settings
        ).first()
        outcomes.append((row.retrained, row.staging_version, row.promoted))
    assert outcomes == [(True, "1", True), (True, "2", False)]


def test_drift_check_after_retraining_does_not_rescan_inference_log(
    spark, tables, monkeypatch
):
    data_dir = tables(
        reference_snapshot=make_person_rows(80, workclass="Private"),
        inference_log=make_person_rows(70, age=25, sex="Male"),
        census_raw=make_person_rows(80, age=25),
    )
    rows_read = spark.sparkContext.accumulator(0)
    original_read_as_stored = retraining.read_as_stored
    rows_read_by_first_check = []
    original_answer_requests = retraining.answer_requests

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    def patched_read_as_stored(session, input_dir, table_name):
        df = original_read_as_stored(session, input_dir, table_name)
        if table_name == "reference_snapshot":
            return df.drop("sex")
        return (
            df.mapInArrow(count_rows, df.schema)
            if table_name == "inference_log"
            else df
        )

    def spy_answer_requests(*args):
        rows_read_by_first_check.append(rows_read.value)
        return original_answer_requests(*args)

    monkeypatch.setattr(retraining, "read_as_stored", patched_read_as_stored)
    monkeypatch.setattr(retraining, "answer_requests", spy_answer_requests)
    summary = retraining.retrain_on_drift(
        spark, data_dir, settings=TINY_MODEL_SETTINGS
    ).first()
    # The one feature that still drifts (sex) is present only in the new baseline.
    scores = (summary.drift_score, summary.drift_score_after)
    assert scores == pytest.approx((2 / 12, 1 / 13), abs=1e-6)
    assert rows_read.value > 0 and rows_read_by_first_check == [rows_read.value]


def test_input_and_served_rows_are_logged_exactly_once_in_any_job_order(
    spark, tables, odd_rows
):
    init_store = features.init_feature_store
    ingest_log = inference_log.inference_log_stream
    serve = serving.serve_predictions_stream
    serve_with_metrics = serving.serving_metrics_stream
    job_orders = [
        (serve,),
        (serve, init_store, ingest_log),
        (init_store, ingest_log, serve),
        (ingest_log, serve, init_store, serve_with_metrics),
    ]
    inputs = {name: odd_rows[name] for name in ("stage_events", "model_nodes")}
    inputs |= {
        "reference_snapshot": make_person_rows(9),
        "inference_log": make_person_rows(7, request_id=lambda i: i),
    }
    inputs |= {"predict_requests": make_requests(datetime(2025, 4, 28), range(5))}

    def run_and_verify(jobs, data_dir):
        for job in jobs:
            job(spark, data_dir, data_dir)
        assert (
            monitoring.drift_check(spark, data_dir, data_dir).first().current_rows
            == 7 + 5
        )
        add_file(data_dir, "inference_log", make_person_rows(10)[7:])
        ingest_log(spark, data_dir, data_dir)
        rows_by_id = collect_by_key(
            read_input(spark, data_dir, "inference_log"), "inference_id"
        )
        assert sorted(
            key for key, row in rows_by_id.items() if not row.scored_here
        ) == [*range(10)]
        assert sorted(
            row.request_id for row in rows_by_id.values() if row.scored_here
        ) == [*range(5)]

    with ThreadPoolExecutor(len(job_orders)) as pool:
        list(
            pool.map(run_and_verify, job_orders, [tables(**inputs) for _ in job_orders])
        )


def test_serve_and_monitor_populates_dashboard_and_alerts_once(spark, tables, odd_rows):
    event_time = datetime(2025, 4, 30, 23, 59, 30)
    requests = make_requests(event_time, [0, 1, 1]) + make_requests(
        event_time, [2, 3, 4], "/shadow"
    )
    requests[0]["body"] = "{}"
    other_instance_request = {
        "request_id": 1,
        "instance_id": 7,
        "finished_at": event_time,
        "endpoint": "/predict",
    }
    data_dir = tables(
        **{name: odd_rows[name] for name in ("stage_events", "model_nodes")},
        reference_snapshot=make_person_rows(9),
        inference_log=make_person_rows(
            6, logged_at=lambda i: datetime(2025, 4, 20 + i), age=None
        ),
        predict_requests=requests,
        served_requests=[other_instance_request | {"status_code": 200}],
    )
    first_run = collect_by_key(
        lifecycle.serve_and_monitor(spark, data_dir, data_dir), "feature"
    )
    assert first_run == collect_by_key(
        lifecycle.serve_and_monitor(spark, data_dir, data_dir), "feature"
    )
    assert len(first_run) == 13 and {row[6:] for row in first_run.values()} == {
        (True, 6, 4, 3)
    }
    assert (first_run["age"].current_values, first_run["age"].current_rows) == (7, 9)
    assert first_run["capital_gain"][1:4] == (9, 0.0, False)
    assert AlertLog(Workspace(spark, data_dir)).requests.read().count() == 1

    panels = collect_by_key(
        operations.dashboard_snapshot(spark, data_dir), "panel", "series"
    )
    assert panels["total_requests", "total"].reading == 5 + 1
    assert panels["request_rate", "/predict 200"].reading == pytest.approx(2 / 60)
    assert not any(panel == "latency_p95" for panel, _ in panels)


def test_latency_is_measured_from_request_arrival(spark):
    rows = ({"received_at": datetime(2025, 4, 1, 0, 0, second)} for second in (1, 5))
    responses_df = create_dataframe(spark, rows, "received_at timestamp_ntz")
    telemetry_df = with_telemetry(responses_df, datetime(2025, 4, 1, 0, 0, 3, 500_000))
    assert [row.latency_seconds for row in telemetry_df.collect()] == [2.5, None]


def test_first_model_is_promoted_exactly_once_across_restart(
    spark, tables, odd_rows, workspace, monkeypatch
):
    rows = make_person_rows(
        80, occupation=lambda i: "Pilot" if i % 4 == 0 else f"job {i % 4}"
    )
    occupations = ["Pilot", "job 1", "unseen"]
    requests = make_requests(datetime(2025, 4, 1), range(4), "/shadow")
    for request, occupation in zip(requests, [*occupations, None], strict=True):
        request["body"] = json.dumps(PERSON | {"occupation": occupation})
    data_dir = tables(
        features_train=rows,
        features_test=rows,
        predict_requests=requests,
        stage_events=odd_rows["stage_events"],
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(lifecycle, "apply_evaluation_record", stop)
        lifecycle.train_and_serve(spark, data_dir, workspace.path, TINY_MODEL_SETTINGS)
    responses = sorted(
        lifecycle.train_and_serve(
            spark, data_dir, workspace.path, TINY_MODEL_SETTINGS
        ).collect()
    )

    registry = Registry(spark, workspace.path)
    transitions = [
        (event.version_no, event.stage) for event in sorted(registry.events().collect())
    ]
    assert transitions == [(1, "None"), (1, "Staging"), (1, "Production")]
    features_df = spark.createDataFrame(
        make_person_rows(3, occupation=occupations.__getitem__)
    )
    expected = (
        score(features_df, {"p": registry.load("income_model", 1)})
        .sort("row_id")
        .collect()
    )
    assert responses[:3] == [
        (r.row_id, 200, int(r.p > 0.5), round(r.p, 4), "1") for r in expected
    ]
    assert (responses[0].prediction, responses[1].prediction) == (1, 0)
    assert responses[3] == (3, 422, None, None, None)
    assert (
        workspace.own("inference_log").read().select("model_version").collect()
        == [("1",)] * 3
    )


def test_streaming_alerts_are_processed_exactly_once_across_restart(
    spark, tables, workspace, monkeypatch
):
    def make_log_rows(day, count, **overrides):
        return make_person_rows(
            count, logged_at=datetime(2025, 4, day, 12), **overrides
        )

    drifted_features = {"sex": "Male", "race": "White"}
    settings = TINY_MODEL_SETTINGS.changed(
        monitoring={"window_days": 1, "history_days": 3}
    )
    data_dir = tables(
        reference_snapshot=make_person_rows(9),
        census_source=make_source_batch(1),
        inference_log=[
            row
            for day in (27, 28, 30)
            for row in make_log_rows(day, 1, **drifted_features)
        ],
    )
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped by"
    ):
        patch.setattr(retraining, "evaluate", stop)
        lifecycle.retrain_from_alerts_stream(spark, data_dir, workspace.path, settings)
    alerts = AlertLog(workspace)
    assert sorted(
        check_time.day for check_time in collect_by_check_time(alerts.requests)
    ) == [28, 29]

    # Add late-arriving rows that dilute the first check's drift, and a new batch for the next run.
    add_file(data_dir, "inference_log", make_log_rows(27, 200))
    add_file(data_dir, "census_source", make_source_batch(2))
    for _ in range(2):
        result_df = lifecycle.retrain_from_alerts_stream(
            spark, data_dir, workspace.path, settings
        )
        assert [row[:6] for row in sorted(result_df.collect())] == [
            (datetime(2025, 4, 29), 0.153846, True, 64, "1", "none"),
            (datetime(2025, 5, 1), 0.153846, True, 128, "2", "1"),
        ]
    processed_alerts = collect_by_key(
        retraining.retrainings(workspace).read(), "triggered_at"
    )
    assert (
        processed_alerts.keys() == collect_by_key(alerts.read(), "triggered_at").keys()
    )
    assert (
        len(processed_alerts),
        len({row.run_id for row in processed_alerts.values()}),
    ) == (3, 2)
