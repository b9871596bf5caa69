"""Jobs that query the model registry and transition model versions between stages."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwatch.config import DEFAULT_SETTINGS, Settings
from driftwatch.operators import comparison, stages
from driftwatch.plans.evaluation import EVALUATION_FILE, RECORD_LAYOUT
from driftwatch.schema import STAGING
from driftwatch.session import create_dataframe
from driftwatch.sources import files
from driftwatch.sources.inputs import read_input
from driftwatch.sources.registry import WritableRegistry
from driftwatch.sources.table import Table
from driftwatch.sources.workspace import Workspace

log = logging.getLogger(__name__)

_STAGE_CHANGE_COLUMNS = (*stages.VERSION_KEY, "stage_before", "stage_after")


def model_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's version and training run for production and shadow serving."""
    return stages.loadable_versions(read_input(spark, data_dir, "stage_events"))


def register_challengers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Move each model's latest unstaged version to Staging, leaving earlier challengers there."""
    registry = WritableRegistry(Workspace(spark, output_dir), data_dir)
    events_before_df = registry.events()
    staged_count = registry.move(stages.staging_transitions(events_before_df))
    log.info("Staged %d versions", staged_count)
    return stages.stage_changes(events_before_df, registry.events()).selectExpr(
        *_STAGE_CHANGE_COLUMNS,
        f"stage_after = '{STAGING}' AND latest_in_stage AS is_challenger",
    )


def promote_challengers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Evaluate each model's challenger on saved holdout scores and promote it if it qualifies."""
    workspace = Workspace(spark, output_dir)
    registry = WritableRegistry(workspace, data_dir)
    events_before_df = registry.events()
    holdout_df = read_input(spark, data_dir, "holdout_scores")
    aucs_df = comparison.with_holdout_aucs(
        stages.contenders(events_before_df), holdout_df
    )
    threshold = settings.promotion.min_auc_improvement
    evaluations(workspace).replace(comparison.apply_promotion_gate(aucs_df, threshold))
    apply_evaluations(registry)
    changes_df = stages.stage_changes(events_before_df, registry.events())
    return changes_df.selectExpr(
        *_STAGE_CHANGE_COLUMNS, "stage_before != stage_after AS changed"
    )


def evaluations(workspace: Workspace) -> Table:
    """Return the table that stores each model's latest holdout evaluation."""
    return workspace.table("evaluations", comparison.EVALUATION_SCHEMA)


def apply_evaluations(registry: WritableRegistry) -> int:
    """Apply all models' saved evaluations, which must exist, and return the transition count."""
    return _apply_decisions(registry, evaluations(registry.workspace).read())


def apply_evaluation_record(registry: WritableRegistry) -> int:
    """Apply the served model's evaluation record, which must exist; return the transition count."""
    record = files.read_json(
        registry.spark, registry.workspace.location(EVALUATION_FILE)
    )
    record_df = create_dataframe(
        registry.spark, [record], f"model_name string, {RECORD_LAYOUT}"
    )
    version_cols = ("staging_version", "production_version")
    return _apply_decisions(
        registry,
        record_df.withColumns({c: F.col(c).try_cast("bigint") for c in version_cols}),
    )


def _apply_decisions(registry: WritableRegistry, decisions_df: DataFrame) -> int:
    transition_count = registry.move(
        stages.promotion_transitions(registry.events(), decisions_df)
    )
    log.info("Promotion changed the stage of %d versions", transition_count)
    return transition_count
