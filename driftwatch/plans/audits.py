"""Jobs that audit serving logs for shadow divergence, lost writes and stale model versions."""

from pyspark.sql import DataFrame, SparkSession

from driftwatch.config import DEFAULT_SETTINGS, Settings
from driftwatch.operators import inferences
from driftwatch.operators.audits import audit_log_completeness, audit_serving_versions
from driftwatch.sources.inputs import read_input, read_inputs


def shadow_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often shadow and production predictions differ, per version pair and overall."""
    return inferences.divergence_by_versions(_read_shadow_pairs(spark, data_dir))


def shadow_divergence_running(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the running divergence rate since server startup at each shadowed request."""
    requests = read_input(spark, data_dir, "served_requests")
    return inferences.running_divergence(_read_shadow_pairs(spark, data_dir), requests)


def lost_inference_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile served requests with the inference log to detect silent write failures."""
    requests, inference_log = read_inputs(
        spark, data_dir, "served_requests", "inference_log"
    ).values()
    return audit_log_completeness(requests, inference_log)


def served_version_audit(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find inferences served by a former champion, since servers load models only at startup."""
    inference_log, events = read_inputs(
        spark, data_dir, "inference_log", "stage_events"
    ).values()
    return audit_serving_versions(inference_log, events, settings.model.name)


def _read_shadow_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return inferences.shadow_pairs(read_input(spark, data_dir, "inference_log"))
