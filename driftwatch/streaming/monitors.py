"""Streaming jobs that maintain data quality results, drift scores and model registry state."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwatch.config import DEFAULT_SETTINGS, Settings
from driftwatch.functions.labels import DRIFT_GAUGE, RED_THRESHOLDS, severity
from driftwatch.functions.times import to_event_date
from driftwatch.operators import stages
from driftwatch.operators.expectations import FEATURE_RULES, run_suite
from driftwatch.sources.inputs import read_input, stream_input
from driftwatch.sources.workspace import Workspace
from driftwatch.streaming.batches import upsert_stream_aggregates, small_state_session
from driftwatch.streaming.drift_monitor import DriftMonitor

DAILY_CHECK_SCHEMA = "event_date date, check_name string, checked bigint, unexpected bigint, success boolean"


def validate_inference_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Validate live inferences against the raw table's feature rules, aggregating results by day.

    The streaming state holds one row of counters per day.
    """
    workspace = Workspace(spark, output_dir)
    key_columns = ["event_date", "check_name"]
    results_table = workspace.table(
        "inference_checks", DAILY_CHECK_SCHEMA, key=key_columns
    ).create()
    session = small_state_session(spark)
    inferences = stream_input(session, data_dir, "inference_log", settings.stream)
    checks = (
        run_suite(inferences, FEATURE_RULES, [to_event_date("logged_at")])
        .selectExpr("event_date", "inline(results)")
        .withColumn("check_name", F.expr("check_name || ':' || column_name"))
    )
    upsert_stream_aggregates(
        checks, "inference_checks", workspace, settings.stream, results_table
    )
    return results_table.read()


def registry_upsert_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Upsert each model version's current stage from registry events that may arrive out of order.

    The streaming state holds one row per version.
    """
    workspace = Workspace(spark, output_dir)
    schema = stages.CURRENT_STAGE_SCHEMA
    table = workspace.table("current_stages", schema, key=stages.VERSION_KEY).create()
    session = small_state_session(spark)
    events = stream_input(session, data_dir, "stage_events", settings.stream)
    upsert_stream_aggregates(
        stages.current_stages(events),
        "current_stages",
        workspace,
        settings.stream,
        table,
    )
    return stages.mark_latest(table.read())


def drift_monitor_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Update each daily check's drift score and severity as inferences arrive.

    Each check that detects drift raises one alert with a retraining request. Checks stop at
    `monitoring.as_of`, so set it to a future time for a long-running stream.
    """
    reference = read_input(spark, data_dir, "reference_snapshot")
    monitor = DriftMonitor(Workspace(spark, output_dir), reference, settings)
    monitor.run(data_dir)
    severity_col = severity(F.col("drift_score"), RED_THRESHOLDS[DRIFT_GAUGE]).alias(
        "severity"
    )
    checks = monitor.checks.read()
    return checks.select(
        "check_date", "current_rows", "drift_score", "drift_detected", severity_col
    )
