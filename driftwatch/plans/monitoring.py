"""Drift monitoring jobs: the current check, daily history and alerts."""

import logging
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwatch.config import DEFAULT_SETTINGS, MonitoringSettings, Settings
from driftwatch.functions.times import to_naive_utc, start_of_day, timestamp_literal
from driftwatch.operators import drift
from driftwatch.operators.distances import compute_drift_statistics
from driftwatch.operators.inferences import filter_recent_days, filter_time_range
from driftwatch.operators.value_counts import (
    count_values,
    daily_counts,
    build_profile,
    reference_counts,
    shared_features,
)
from driftwatch.schema import MONITORED_FEATURES, NUMERIC_FEATURES
from driftwatch.session import checkpoint, collect_bounded, create_dataframe
from driftwatch.sources.alerts import AlertLog, write_report
from driftwatch.sources.inputs import read_as_stored, read_input
from driftwatch.sources.table import Table
from driftwatch.sources.workspace import Workspace

log = logging.getLogger(__name__)

CHECK_SCHEMA = (
    "drift_score double, drift_detected boolean, drifted_columns int, total_columns int, "
    "drift_threshold double, check_window_days int, current_rows bigint, reference_rows bigint"
)
HISTORY_SCHEMA = (
    "check_date date, feature string, current_values bigint, distance double, drifted boolean, "
    "drift_score double"
)


def drift_check(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Check recent inferences for drift against the reference snapshot.

    The drift score is the fraction of monitored features that drifted.
    """
    reference_df = read_as_stored(spark, data_dir, "reference_snapshot")
    inferences_df = read_as_stored(spark, data_dir, "inference_log")
    summary = run_check(
        reference_df, inferences_df, Workspace(spark, output_dir), settings.monitoring
    )
    return create_dataframe(spark, [summary], CHECK_SCHEMA)


def drift_checks_table(workspace: Workspace) -> Table:
    """Return the table that stores the latest drift check for each run date."""
    schema = f"run_date date, {CHECK_SCHEMA}, report_path string"
    return workspace.table("drift_checks", schema, key=["run_date"])


def count_window_values(
    inferences: DataFrame, settings: MonitoringSettings
) -> DataFrame:
    """Checkpoint the lookback window's value counts for reuse across reference datasets."""
    features = _shared_monitored_features(inferences)
    current_df = filter_recent_days(inferences, settings.as_of, settings.window_days)
    return checkpoint(count_values(_cast_features(current_df, features), features))


def measure_drift(
    reference: DataFrame,
    inferences: DataFrame,
    settings: MonitoringSettings,
    counted: DataFrame | None = None,
) -> DataFrame:
    """Return a one-row drift summary for the monitored features present in both DataFrames.

    Pass the result of `count_window_values` as `counted` to avoid rescanning the inferences.
    """
    features = _shared_monitored_features(reference, inferences)
    current_df = filter_recent_days(inferences, settings.as_of, settings.window_days)
    typed_dfs = (_cast_features(df, features) for df in (reference, current_df))
    stats_df = compute_drift_statistics(build_profile(*typed_dfs, features, counted))
    drift_df = drift.with_drift_results(stats_df, settings.small_sample_tests)
    summary_df = drift.summarize_drift(drift_df, settings.drift_threshold)
    return summary_df.withColumn("check_window_days", F.lit(settings.window_days))


def run_check(
    reference: DataFrame,
    inferences: DataFrame,
    workspace: Workspace,
    settings: MonitoringSettings,
    counted: DataFrame | None = None,
) -> dict:
    """Run, save and return one drift check, writing a report unless its window is empty."""
    summary = (
        measure_drift(reference, inferences, settings, counted)
        .first()
        .asDict(recursive=True)
    )
    report_path = (
        write_report(workspace, settings.as_of, summary)
        if summary["current_rows"]
        else None
    )
    run_metadata = {"run_date": settings.as_of.date(), "report_path": report_path}
    table = drift_checks_table(workspace)
    table.append(
        create_dataframe(workspace.spark, [summary | run_metadata], table.layout)
    )
    log.info(
        "Drift score %s over %d rows", summary["drift_score"], summary["current_rows"]
    )
    return summary


def check_and_alert(
    reference: DataFrame,
    inferences: DataFrame,
    workspace: Workspace,
    settings: MonitoringSettings,
    counted: DataFrame | None = None,
) -> dict:
    """Call `run_check` and alert on drift, unless an alert already exists for that check time."""
    summary = run_check(reference, inferences, workspace, settings, counted)
    if summary["drift_detected"]:
        AlertLog(workspace).raise_alerts({to_naive_utc(settings.as_of): summary})
    return summary


def drift_column_report(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report each monitored feature's distance from the reference and whether it drifted."""
    profile = build_profile(
        *read_reference_and_window(spark, data_dir, settings), MONITORED_FEATURES
    )
    feature_type = F.when(
        F.col("feature").isin(*NUMERIC_FEATURES), "numeric"
    ).otherwise("text")
    return drift.with_drift_results(
        compute_drift_statistics(profile), settings.monitoring.small_sample_tests
    ).select(
        "feature",
        feature_type.alias("kind"),
        "test_name",
        "reference_values",
        "current_values",
        F.col("result").alias("distance"),
        "threshold",
        "drifted",
    )


def drift_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Backfill each feature's daily drift distance, overwriting only the dates covered."""
    scored_df = drift.with_drift_score(
        _compute_daily_drift(spark, data_dir, settings), "check_date"
    )
    table = drift_history_table(Workspace(spark, output_dir))
    return table.append(scored_df.withColumnRenamed("result", "distance"))


def drift_history_table(workspace: Workspace) -> Table:
    """Return the table of backfilled drift checks, keyed by check date."""
    return workspace.table("drift_history", HISTORY_SCHEMA, key=["check_date"])


def drift_episodes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each feature's drift episodes with their start date, end date and peak distance."""
    daily_drift_df = _compute_daily_drift(spark, data_dir, settings)
    return drift.find_drift_episodes(
        daily_drift_df, settings.monitoring.check_dates[-1]
    )


def drift_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Run the daily checks and raise an alert with a retraining request whenever drift is found."""
    workspace = Workspace(spark, output_dir)
    monitoring = settings.monitoring
    check_dates = monitoring.check_dates
    daily_drift_df = _compute_daily_drift(spark, data_dir, settings)
    checks_df = drift.summarize_drift(
        daily_drift_df, monitoring.drift_threshold, ["check_date"]
    )
    drifted_checks = collect_bounded(
        checks_df.filter("drift_detected"), len(check_dates), "checks"
    )
    alert_log = AlertLog(workspace)
    alert_log.raise_alerts(
        {
            start_of_day(row.check_date): row.asDict(recursive=True)
            for row in drifted_checks
        }
    )
    start = timestamp_literal(start_of_day(check_dates[0]))
    end = timestamp_literal(start_of_day(check_dates[-1]))
    return alert_log.read().filter(F.col("triggered_at").between(start, end))


def read_reference_and_window(
    spark: SparkSession, data_dir: str, settings: Settings
) -> tuple[DataFrame, DataFrame]:
    """Read the reference snapshot and the inferences since the start of the lookback window."""
    inferences_df = read_input(spark, data_dir, "inference_log")
    current_df = filter_recent_days(
        inferences_df, settings.monitoring.as_of, settings.monitoring.window_days
    )
    return read_input(spark, data_dir, "reference_snapshot"), current_df


def _compute_daily_drift(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    check_dates = settings.monitoring.check_dates
    window_days = settings.monitoring.window_days
    inferences_df = filter_time_range(
        read_input(spark, data_dir, "inference_log"),
        start_of_day(check_dates[0] - timedelta(days=window_days)),
        start_of_day(check_dates[-1]),
    )
    return drift.compute_daily_drift(
        reference_counts(
            read_input(spark, data_dir, "reference_snapshot"), MONITORED_FEATURES
        ),
        daily_counts(inferences_df, MONITORED_FEATURES),
        check_dates,
        window_days,
        settings.monitoring.small_sample_tests,
    )


def _shared_monitored_features(*dfs: DataFrame) -> list[str]:
    features = shared_features(MONITORED_FEATURES, *dfs)
    if not features:
        raise ValueError("the reference and the inferences share no monitored feature")
    return features


def _cast_features(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Select the features cast to numeric or string types, regardless of the source schema."""
    target_types = {
        name: "DOUBLE" if name in NUMERIC_FEATURES else "STRING" for name in features
    }
    target_types |= {
        name: "INT" for name in NUMERIC_FEATURES if (name, "int") in df.dtypes
    }
    return df.selectExpr(
        *(f"try_cast({name} AS {target_types[name]}) AS {name}" for name in features)
    )
