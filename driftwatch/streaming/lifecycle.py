"""End-to-end jobs that combine training, serving and monitoring in one workspace."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwatch.config import DEFAULT_SETTINGS, Settings
from driftwatch.functions.labels import is_shadow
from driftwatch.plans.evaluation import evaluate
from driftwatch.plans.monitoring import check_and_alert
from driftwatch.plans.promotion import apply_evaluation_record
from driftwatch.plans.retraining import RequestedTraining, answer_requests, retrainings
from driftwatch.plans.training import train_and_register
from driftwatch.session import create_dataframe, run_concurrently
from driftwatch.sources.feature_store import INFERENCES, TEST, TRAIN
from driftwatch.sources.inputs import (
    input_exists,
    read_as_stored,
    read_given,
    read_input,
    read_inputs,
)
from driftwatch.sources.registry import WritableRegistry
from driftwatch.sources.workspace import Workspace
from driftwatch.streaming.drift_monitor import DriftMonitor
from driftwatch.streaming.serving import ENDPOINTS, RequestStream

FIRST_RUN_ID = "first_model"

_MONITORING_RESULT_SCHEMA = (
    "feature string, current_values bigint, distance double, drifted boolean, current_rows bigint, "
    "drift_score double, drift_detected boolean, given_rows bigint, new_production_rows bigint, "
    "new_shadow_rows bigint"
)


def train_and_serve(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Train the first model for an empty registry, run the promotion gate, and serve all requests.

    On restart the model is loaded from the registry, so neither feature table is required.
    """
    workspace = Workspace(spark, output_dir)
    model_name = settings.model.name
    registry = WritableRegistry(workspace)
    version = registry.version_of_run(model_name, FIRST_RUN_ID)
    if version is None:
        train_df, test_df = read_inputs(spark, data_dir, TRAIN, TEST).values()
        version = train_and_register(
            train_df, test_df, registry, settings, FIRST_RUN_ID
        )
    if registry.contenders(model_name) == (None, version):
        evaluate(read_input(spark, data_dir, TEST), registry, workspace, settings)
        apply_evaluation_record(registry)
    stream = RequestStream(workspace, data_dir, settings, ENDPOINTS)
    stream.run(registry)
    return stream.responses.read().select(
        "request_id", "status_code", "prediction", "prediction_proba", "model_version"
    )


def serve_and_monitor(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Serve all requests, append to the existing log, and check old and new traffic for drift.

    Returns per-feature drift results with the overall result and log row counts by source.
    """
    workspace = Workspace(spark, output_dir)
    reference = read_as_stored(spark, data_dir, "reference_snapshot")
    stream = RequestStream(workspace, data_dir, settings, ENDPOINTS)
    stream.store.take_over_log(data_dir)
    stream.run()
    inferences = stream.store.read(INFERENCES)
    is_new = F.col("scored_here")
    source_counts = inferences.agg(
        F.count_if(~is_new).alias("given_rows"),
        F.count_if(is_new & ~is_shadow()).alias("new_production_rows"),
        F.count_if(is_new & is_shadow()).alias("new_shadow_rows"),
    )
    run_drift_check = partial(
        check_and_alert, reference, inferences, workspace, settings.monitoring
    )
    drift_report, counts = run_concurrently(spark, run_drift_check, source_counts.first)
    summary = drift_report | counts.asDict()
    rows = (
        summary | feature | {"distance": feature["result"]}
        for feature in drift_report["features"]
    )
    return create_dataframe(spark, rows, _MONITORING_RESULT_SCHEMA)


def retrain_from_alerts_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Raise drift alerts as inferences arrive, then retrain and run the promotion gate for each.

    Drift checks keep their initial baseline even if retraining writes a new one. Returns each
    check whose final result shows drift, joined to the retraining run it triggered.
    """
    workspace = Workspace(spark, output_dir)
    read_reference = (
        read_given
        if input_exists(spark, data_dir, "reference_snapshot")
        else read_input
    )
    monitor = DriftMonitor(
        workspace, read_reference(spark, data_dir, "reference_snapshot"), settings
    )
    training_factory = partial(RequestedTraining, workspace, data_dir, settings)
    process_retraining_requests = partial(answer_requests, workspace, training_factory)
    process_retraining_requests()
    monitor.run(data_dir, after_alerts=process_retraining_requests)
    drifted_checks = monitor.checks.read().filter("drift_detected")
    return (
        drifted_checks.selectExpr(
            "CAST(check_date AS TIMESTAMP_NTZ) AS triggered_at", "drift_score"
        )
        .join(retrainings(workspace).create().read(), "triggered_at")
        .select(
            "triggered_at",
            "drift_score",
            "retrained",
            "train_rows",
            "staging_version",
            "production_before",
            "staging_auc",
            "production_auc",
            "promoted",
            "production_after",
        )
    )
