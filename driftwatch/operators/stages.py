"""Derive the state of the model registry from its stage change events.

A version's stage is that of its latest event. A model's *champion* is its highest version in
Production and its *challenger* is the highest in Staging.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from driftwatch.functions.labels import format_version
from driftwatch.schema import ARCHIVED, NO_VERSION, PRODUCTION, STAGING, UNSTAGED

VERSION_KEY = ["model_name", "version_no"]
CURRENT_STAGE_SCHEMA = (
    "model_name string, version_no bigint, stage string, run_id string, changed_at timestamp_ntz, "
    "registered_at timestamp_ntz, event_count bigint"
)


def current_stages(events: DataFrame) -> DataFrame:
    """Return the latest event per version, breaking ties by event ID. Also supports streaming."""
    return (
        events.groupBy(*VERSION_KEY)
        .agg(
            F.expr("max(struct(changed_at, event_id, stage, run_id)) AS last"),
            F.min("changed_at").alias("registered_at"),
            F.count("*").alias("event_count"),
        )
        .select(
            *VERSION_KEY,
            "last.stage",
            "last.run_id",
            "last.changed_at",
            "registered_at",
            "event_count",
        )
    )


def mark_latest(stages: DataFrame) -> DataFrame:
    """Add `latest_in_stage`, which flags the highest version per model and stage."""
    max_version = F.max("version_no").over(Window.partitionBy("model_name", "stage"))
    return stages.withColumn("latest_in_stage", F.col("version_no") == max_version)


def contenders(events: DataFrame) -> DataFrame:
    """Return each model's champion (`production_version`) and challenger (`staging_version`)."""
    return _champion_and_challenger(events).selectExpr(
        "model_name",
        "champion.version_no AS production_version",
        "challenger.version_no AS staging_version",
    )


def loadable_versions(events: DataFrame) -> DataFrame:
    """Return the versions of each model that a server would load for Production and Staging."""
    slots = _stages_by_model(events).selectExpr(
        "*", f"explode(array('{PRODUCTION}', '{STAGING}')) AS slot"
    )
    latest_per_slot = slots.groupBy("model_name", "slot").agg(
        F.expr("max(IF(stage = slot, struct(version_no, run_id), NULL)) AS highest"),
        F.expr("count_if(stage = slot) AS versions_in_stage"),
    )
    return latest_per_slot.select(
        "model_name",
        F.col("slot").alias("stage"),
        format_version(F.col("highest.version_no")).alias("model_version"),
        F.expr(f"coalesce(highest.run_id, '{NO_VERSION}') AS run_id"),
        F.expr("highest IS NOT NULL AS loaded"),
        "versions_in_stage",
    )


def staging_transitions(events: DataFrame) -> DataFrame:
    """Return the transitions that move each model's highest unstaged version to Staging."""
    versions = mark_latest(_stages_by_model(events))
    latest_unstaged = versions.filter(f"stage = '{UNSTAGED}' AND latest_in_stage")
    return latest_unstaged.select(*VERSION_KEY, F.lit(STAGING).alias("stage"), "run_id")


def promotion_transitions(events: DataFrame, evaluations: DataFrame) -> DataFrame:
    """Return the transitions that archive outperformed champions and promote their challengers.

    An evaluation applies only while its two versions are still champion and challenger, so stale
    or already applied evaluations produce no transitions.
    """
    promotions = evaluations.join(
        _champion_and_challenger(events), "model_name"
    ).filter(
        """should_promote AND staging_version = challenger.version_no
        AND production_version <=> champion.version_no"""
    )
    transitions = promotions.selectExpr(
        "model_name",
        f"stack(2, champion, '{ARCHIVED}', challenger, '{PRODUCTION}') AS (moved, stage)",
    )
    return transitions.filter("moved IS NOT NULL").select(
        "model_name", "moved.version_no", "stage", "moved.run_id"
    )


def stage_changes(events_before: DataFrame, events_after: DataFrame) -> DataFrame:
    """Return each version's `stage_before` and `stage_after` from two event log snapshots."""
    tagged_events = events_before.selectExpr("*", "'before' AS seen").unionByName(
        events_after.selectExpr("*", "'after' AS seen")
    )
    event = F.struct("changed_at", "event_id", "stage")

    def latest_stage(snapshot: str) -> Column:
        return F.max(F.when(F.col("seen") == snapshot, event)).stage

    versions = (
        tagged_events.repartition("model_name")
        .groupBy(*VERSION_KEY)
        .agg(
            latest_stage("before").alias("stage_before"),
            latest_stage("after").alias("stage"),
        )
    )
    return mark_latest(versions).dropna().withColumnRenamed("stage", "stage_after")


def _stages_by_model(events: DataFrame) -> DataFrame:
    """Compute `current_stages` partitioned by model, so later per-model steps reuse one shuffle.

    A model has only a few events per training run, regardless of the size of its training data.
    """
    return current_stages(events.repartition("model_name"))


def _champion_and_challenger(events: DataFrame) -> DataFrame:
    """Return the `version_no` and `run_id` of each model's `champion` and `challenger`."""

    def latest_version(stage: str) -> Column:
        return F.max(F.when(F.col("stage") == stage, F.struct("version_no", "run_id")))

    return (
        _stages_by_model(events)
        .groupBy("model_name")
        .agg(
            latest_version(PRODUCTION).alias("champion"),
            latest_version(STAGING).alias("challenger"),
        )
    )
