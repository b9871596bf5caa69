"""Streams give the same result however they are cut, stopped and resumed."""

import json
import time
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from itertools import accumulate
from pathlib import Path

import pytest
from pyspark.errors import PySparkRuntimeError, StreamingQueryException

from driftwatch.config import DEFAULT_SETTINGS
from driftwatch.operators import lookup
from driftwatch.operators.forest import Node
from driftwatch.operators.trees import Model
from driftwatch.schema import PREDICT_ENDPOINT, SHADOW_ENDPOINT
from driftwatch.sources.feature_store import INFERENCES
from driftwatch.sources.registry import Registry
from driftwatch.sources.table import Table
from driftwatch.sources.workspace import Workspace
from driftwatch.streaming import batches, inference_log, monitors, serving, traffic
from tests.stated_results import STREAM_JOBS
from tests.support import (
    add_file,
    assert_matches_sql,
    assert_same_rows,
    collect_by_key,
    make_stage_events,
    make_person_rows,
    write_tables,
)

SOURCES = {
    serving.serve_predictions_stream: "predict_requests",
    serving.serve_shadow_stream: "predict_requests",
    monitors.drift_monitor_stream: "inference_log",
    inference_log.inference_log_stream: "inference_log",
    inference_log.dedup_inference_stream: "inference_log",
    inference_log.shadow_divergence_stream: "inference_log",
    monitors.validate_inference_stream: "inference_log",
    monitors.registry_upsert_stream: "stage_events",
    traffic.request_rate_stream: "served_requests",
    traffic.latency_p95_stream: "served_requests",
}
ONE_FILE_PER_BATCH_SETTINGS = DEFAULT_SETTINGS.changed(
    stream={"max_files_per_batch": 1}
)


@pytest.fixture(scope="module")
def interrupted(spark, odd_rows, tmp_path_factory):
    """Each stream over three files, stopped right after the first write for the second file."""
    stop_in, append = set(), Table.append

    def append_then_maybe_stop(table, rows, tag=""):
        written = append(table, rows, tag)
        if any(table.path.startswith(f"{folder}/") for folder in tuple(stop_in)):
            raise InterruptedError("stopped by the test")
        return written

    def run(job, folder):
        source = SOURCES[job]
        output_dir = str(folder / "output")
        parts = [odd_rows[source][start::3] for start in range(3)]
        data_dir = write_tables(folder / "input", odd_rows | {source: parts[0]})
        job(spark, data_dir, output_dir, ONE_FILE_PER_BATCH_SETTINGS)
        add_file(data_dir, source, parts[1])
        stop_in.add(output_dir)
        with pytest.raises(StreamingQueryException, match="stopped by the test"):
            job(spark, data_dir, output_dir, ONE_FILE_PER_BATCH_SETTINGS)
        stop_in.remove(output_dir)
        add_file(data_dir, source, parts[2])
        return job(spark, data_dir, output_dir, ONE_FILE_PER_BATCH_SETTINGS), Workspace(
            spark, output_dir
        )

    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(4) as pool:
        patch.setattr(Table, "append", append_then_maybe_stop)
        return {
            job: pool.submit(run, job, tmp_path_factory.mktemp("stream"))
            for job in SOURCES
        }


@pytest.mark.parametrize("job", SOURCES)
def test_an_interrupted_stream_loses_and_doubles_nothing(interrupted, odd_dir, job):
    result, _ = interrupted[job].result()
    assert_matches_sql(result, STREAM_JOBS[job], odd_dir)


def test_the_log_is_stored_in_folders_by_day(interrupted):
    result, workspace = interrupted[inference_log.inference_log_stream].result()
    folders = {
        path.name for path in Path(workspace.path).glob("store/*/*/event_date=*")
    }
    assert folders == {f"event_date={row.event_date}" for row in result.collect()}


def test_predictions_are_logged_counted_and_rejected_exactly_once(
    interrupted, odd_dir, odd_rows
):
    result, workspace = interrupted[serving.serve_predictions_stream].result()
    stream = serving.RequestStream(
        workspace, odd_dir, DEFAULT_SETTINGS, [PREDICT_ENDPOINT]
    )
    sent = {row["request_id"]: row for row in odd_rows["predict_requests"]}
    responses = collect_by_key(result, "request_id")
    logged = collect_by_key(stream.store.read(INFERENCES), "request_id")
    rejected = collect_by_key(stream.rejected.read(), "request_id")

    assert logged.keys() == {
        key for key, row in responses.items() if row.status_code == 200
    }
    assert len({row.inference_id for row in logged.values()}) == len(logged)
    for key, row in logged.items():
        assert row.logged_at == sent[key]["received_at"]
        assert row.prediction_proba == pytest.approx(
            responses[key].prediction_proba, abs=6e-5
        )
    assert rejected.keys() == responses.keys() - logged.keys()
    assert all(
        row.violations and row.body == sent[key]["body"]
        for key, row in rejected.items()
    )
    counts = {
        row.status_code: row.request_count for row in stream.request_counts().collect()
    }
    assert counts == {200: len(logged), 422: len(rejected)}
    per_class = Counter(row.prediction for row in logged.values())
    assert dict(stream.prediction_counts().collect()) == per_class


def test_shadow_scores_are_logged_and_compared_but_never_sent(interrupted, odd_dir):
    result, workspace = interrupted[serving.serve_shadow_stream].result()
    stream = serving.RequestStream(
        workspace, odd_dir, DEFAULT_SETTINGS, [SHADOW_ENDPOINT]
    )
    rows = collect_by_key(result, "request_id")
    logged = collect_by_key(
        stream.store.read(INFERENCES), "request_id", "model_version"
    )
    assert logged.keys() == {
        (key, version) for key in rows for version in ("9", "shadow-v10")
    }
    responses = stream.responses.read()
    totals = ["shadow_divergence_rate", "shadow_total_requests"]
    assert [column for column in responses.columns if "shadow" in column] == totals
    diverged = sum(row.diverged for row in rows.values())
    assert stream.divergence().first()[:3] == (
        len(rows),
        diverged,
        diverged / len(rows),
    )
    told = (
        responses.filter("status_code = 200")
        .groupBy(*totals)
        .count()
        .sort(totals[1])
        .collect()
    )
    assert [row[1] for row in told] == list(accumulate(row[2] for row in told))
    assert told[-1][:2] == (round(diverged / len(rows), 4), len(rows))


def make_two_requests(endpoint):
    envelope = {"received_at": datetime(2025, 4, 1), "endpoint": endpoint}
    bodies = ('{"age": 30}', '{"age": 3}')
    return [
        {**envelope, "request_id": i, "body": body} for i, body in enumerate(bodies)
    ]


def test_without_a_champion_valid_requests_get_503(spark, tables):
    data_dir = tables(predict_requests=make_two_requests(PREDICT_ENDPOINT))
    responses = sorted(serving.serve_predictions_stream(spark, data_dir).collect())
    assert responses == [
        (0, 503, None, None, None, None),
        (1, 422, None, None, None, None),
    ]


@pytest.mark.parametrize("trouble", ["switched off", "not saved", "fails to score"])
def test_trouble_with_the_challenger_does_not_stop_the_responses(
    spark, tables, odd_rows, workspace, monkeypatch, trouble
):
    if trouble == "fails to score":
        load_each = Registry.load_each
        childless = Model({0: {0: Node("age", threshold=30.0)}})

        def with_broken_challenger(registry, name, versions):
            broken = {
                key: childless for key, version in versions.items() if version == 10
            }
            return load_each(registry, name, versions) | broken

        monkeypatch.setattr(Registry, "load_each", with_broken_challenger)
    data_dir = tables(
        predict_requests=make_two_requests(SHADOW_ENDPOINT),
        stage_events=make_stage_events(
            (9, "Production"), (77 if trouble == "not saved" else 10, "Staging")
        ),
        model_nodes=odd_rows["model_nodes"],
    )
    settings = DEFAULT_SETTINGS.changed(
        stream={"shadow_mode": trouble != "switched off"}
    )
    [row] = serving.serve_shadow_stream(
        spark, data_dir, workspace.path, settings
    ).collect()
    assert row[3:] == ("9", None, None, None, None) and row.prediction in (0, 1)
    stream = serving.RequestStream(workspace, data_dir, settings, [SHADOW_ENDPOINT])
    assert stream.divergence().first() == (0, 0, 0.0, "green")


def test_a_failed_write_is_not_blamed_on_the_challenger(
    spark, tables, odd_rows, workspace, monkeypatch
):
    data_dir = tables(
        **odd_rows | {"predict_requests": make_two_requests(SHADOW_ENDPOINT)}
    )

    def fail_once(*_):
        monkeypatch.undo()
        raise PySparkRuntimeError("the disk is full")

    monkeypatch.setattr(Table, "append", fail_once)
    with pytest.raises(StreamingQueryException, match="the disk is full"):
        serving.serve_shadow_stream(spark, data_dir, workspace.path)
    [row] = serving.serve_shadow_stream(spark, data_dir, workspace.path).collect()
    assert row.shadow_version == "shadow-v10" and row.shadow_proba is not None


def test_a_stream_that_lost_its_checkpoint_fails(spark, tables, workspace, monkeypatch):
    data_dir = tables(inference_log=make_person_rows(3))
    inference_log.inference_log_stream(spark, data_dir, workspace.path)
    monkeypatch.setattr(
        batches, "_checkpoint", lambda *_: workspace.location("streams/blank")
    )
    with pytest.raises(
        StreamingQueryException, match="restore the stream's checkpoint"
    ):
        inference_log.inference_log_stream(spark, data_dir, workspace.path)


def test_each_unreadable_line_is_quarantined_with_its_text_and_file(
    spark, tmp_path, workspace
):
    # The broken lines are made up for the test.
    broken = [
        "{not json",
        "{not json",
        '{"request_id": "seven"}',
        "[]",
        '{"body": "{}"}',
    ]
    whole = json.dumps(
        make_two_requests(PREDICT_ENDPOINT)[0], default=datetime.isoformat
    )
    (arriving := tmp_path / "arriving").mkdir()
    (arriving / "mixed.json").write_text("\n".join([*broken, "", whole]))
    result = serving.split_request_files(spark, str(arriving), workspace.path)
    assert [row[1:4] for row in result.collect()] == [(PREDICT_ENDPOINT, 1, 0)]
    quarantined = serving.get_corrupt_records_table(workspace).read().collect()
    assert sorted(row.line for row in quarantined) == sorted(broken)
    assert {Path(row.file_path).name for row in quarantined} == {"mixed.json"}


def test_request_files_are_split_across_restarts(spark, tmp_path, workspace):
    arriving = tmp_path / "arriving"
    arriving.mkdir()
    valid, invalid = make_two_requests(PREDICT_ENDPOINT)
    # The cut-off body is made up for the test.
    cut = {**valid, "request_id": 2, "body": '{"age": 3'}
    arrivals = {"first": [valid, valid, invalid], "second": [invalid, cut, valid]}
    for name, requests in arrivals.items():
        lines = (
            json.dumps(request, default=datetime.isoformat) for request in requests
        )
        (arriving / f"{name}.json").write_text("\n".join(lines))
        result = serving.split_request_files(spark, str(arriving), workspace.path)
    assert [row[1:] for row in result.collect()] == [(PREDICT_ENDPOINT, 1, 2, 1, 2 / 3)]
    accepted, rejected = (
        table.read() for table in serving.get_accepted_and_rejected_tables(workspace)
    )
    assert accepted.select("age", "workclass", "hours_per_week").collect() == [
        (30, "Private", 40)
    ]
    assert dict(rejected.select("body", "violations").collect()) == {
        invalid["body"]: ["age:range"],
        cut["body"]: ["body:malformed"],
    }


def test_a_later_run_time_adds_checks_from_the_stored_counts(spark, tables, workspace):
    logged = make_person_rows(
        5, sex="Male", race="White", logged_at=datetime(2025, 5, 1, 8)
    )
    data_dir = tables(reference_snapshot=make_person_rows(9), inference_log=logged)
    for day in (1, 2):
        settings = DEFAULT_SETTINGS.changed(
            monitoring={"as_of": datetime(2025, 5, day), "history_days": 0}
        )
        result = monitors.drift_monitor_stream(
            spark, data_dir, workspace.path, settings
        )
    checks = [row[1:] for row in sorted(result.collect())]
    assert checks == [(0, 0.0, False, "green"), (5, 0.153846, True, "red")]


def test_with_an_interval_a_stream_keeps_running_and_picks_up_new_files(
    spark, tables, workspace, monkeypatch
):
    own = batches.small_state_session(spark)
    monkeypatch.setattr(monitors, "small_state_session", lambda _: own)
    data_dir = tables(stage_events=make_stage_events((1, "Staging")))
    ongoing = DEFAULT_SETTINGS.changed(stream={"interval_seconds": 1})
    with ThreadPoolExecutor(1) as pool:
        job = pool.submit(
            monitors.registry_upsert_stream, spark, data_dir, workspace.path, ongoing
        )
        while not (own.streams.active or job.done()):
            time.sleep(0.1)
        (query,) = own.streams.active
        try:
            query.processAllAvailable()
            add_file(
                data_dir,
                "stage_events",
                make_stage_events((1, "Staging"), (1, "Production"))[1:],
            )
            while sum(progress.numInputRows for progress in query.recentProgress) < 2:
                query.processAllAvailable()
        finally:
            query.stop()
    assert job.result().select("stage", "event_count").collect() == [("Production", 2)]


def test_deduplicated_rows_can_be_fed_through_again(spark, tables, odd_rows, workspace):
    data_dir = tables(inference_log=odd_rows["inference_log"])
    first = inference_log.dedup_inference_stream(
        spark, data_dir, workspace.path
    ).collect()
    assert any(row.request_id is None for row in first)
    kept = inference_log.DeduplicatedInferenceLog(workspace).read().collect()
    add_file(data_dir, "inference_log", [row.asDict() for row in kept])
    again = inference_log.dedup_inference_stream(
        spark, data_dir, workspace.path
    ).collect()
    assert_same_rows(again, first)


def test_streams_agree_when_batches_are_too_large_to_broadcast_and_tables_are_compacted(
    spark, odd_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", -1)
    monkeypatch.setattr("driftwatch.sources.table.MAX_UNMERGED_WRITES", 2)

    def compare(job):
        result = job(
            spark, odd_dir, str(tmp_path / job.__name__), ONE_FILE_PER_BATCH_SETTINGS
        )
        assert_matches_sql(result, STREAM_JOBS[job], odd_dir)

    jobs = (
        traffic.request_rate_stream,
        inference_log.dedup_inference_stream,
        inference_log.shadow_divergence_stream,
    )
    with ThreadPoolExecutor(len(jobs)) as pool:
        list(pool.map(compare, jobs))


def test_a_session_is_copied_although_a_builder_has_changed_a_fixed_setting(
    spark, tmp_path
):
    given = spark.newSession()
    options = {"spark.checkpoint.dir": str(tmp_path), "own.setting": "kept"}
    spark._get_j_spark_session_module(spark._jvm).applyModifiableSettings(
        given._jsparkSession, options
    )
    assert batches.small_state_session(given).conf.get("own.setting") == "kept"
