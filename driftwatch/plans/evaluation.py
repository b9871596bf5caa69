"""Jobs that evaluate model versions and compare challengers with champions."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwatch.config import DEFAULT_SETTINGS, Settings
from driftwatch.functions.labels import format_version
from driftwatch.operators import comparison, metrics
from driftwatch.operators.stages import VERSION_KEY, contenders
from driftwatch.schema import PRODUCTION, STAGING
from driftwatch.session import create_dataframe
from driftwatch.sources import files
from driftwatch.sources.inputs import read_input
from driftwatch.sources.registry import Registry
from driftwatch.sources.workspace import Workspace

log = logging.getLogger(__name__)

EVALUATION_FILE = "evaluation.json"
SEGMENT_FEATURES = ("sex", "race", "education", "workclass")

RECORD_LAYOUT = (
    "staging_version string, production_version string, staging_auc double, "
    "production_auc double, improvement double, threshold double, should_promote boolean"
)
SEGMENT_SCHEMA = (
    "feature string, segment string, row_count bigint, positives bigint, production_auc double, "
    "staging_auc double, improvement double, passes_gate boolean"
)
LOSS_SCHEMA = (
    "stage string, version_no bigint, tree_no bigint, log_loss double, accuracy double"
)


def evaluate_challenger(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Compare champion and challenger by exact AUC on the test table and save the decision.

    If there is no challenger, log an error and return an empty DataFrame without saving anything.
    """
    test_df = read_input(spark, data_dir, "features_test")
    record = evaluate(
        test_df, Registry(spark, data_dir), Workspace(spark, output_dir), settings
    )
    return create_dataframe(spark, [record] if record else [], RECORD_LAYOUT)


def evaluate(
    test_df: DataFrame, registry: Registry, workspace: Workspace, settings: Settings
) -> dict | None:
    """Score the test set with both model versions, then save and return the evaluation record."""
    model_name = settings.model.name
    champion, challenger = registry.contenders(model_name)
    if challenger is None:
        log.error("Evaluation failed: %s has no challenger", model_name)
        return None
    models = registry.load_each(
        model_name, {"production_auc": champion, "staging_auc": challenger}
    )
    comparison_row = {
        "model_name": model_name,
        "production_version": champion,
        "staging_version": challenger,
    }
    comparison_row |= metrics.model_aucs(test_df, models)
    decision_df = comparison.apply_promotion_gate(
        create_dataframe(
            workspace.spark, [comparison_row], comparison.COMPARISON_SCHEMA
        ),
        settings.promotion.min_auc_improvement,
    )
    version_cols = {
        name: format_version(F.col(name))
        for name in ("staging_version", "production_version")
    }
    rounded_cols = {
        name: F.round(name, 6)
        for name in ("staging_auc", "production_auc", "improvement")
    }
    record = decision_df.withColumns(version_cols | rounded_cols).first().asDict()
    files.write_json(workspace.spark, workspace.location(EVALUATION_FILE), record)
    return record


def evaluate_by_segment(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare champion and challenger per segment, since an overall gain can hide a regression."""
    registry = Registry(spark, data_dir)
    versions = registry.contenders(settings.model.name)
    if None in versions:
        log.warning("Nothing to compare: %s", versions)
        return create_dataframe(spark, [], SEGMENT_SCHEMA)
    return comparison.compare_by_segment(
        read_input(spark, data_dir, "features_test"),
        **registry.load_each(settings.model.name, versions._asdict()),
        features=SEGMENT_FEATURES,
        threshold=settings.promotion.min_auc_improvement,
    )


def logloss_by_round(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute test log loss and accuracy for champion and challenger after each boosting round."""
    registry = Registry(spark, data_dir)
    champion, challenger = registry.contenders(settings.model.name)
    models = registry.load_each(
        settings.model.name, {PRODUCTION: champion, STAGING: challenger}
    )
    if not models:
        return create_dataframe(spark, [], LOSS_SCHEMA)
    stage = F.col("model")
    version = F.when(stage == PRODUCTION, champion).otherwise(challenger).cast("bigint")
    losses_df = metrics.loss_after_each_tree(
        read_input(spark, data_dir, "features_test"), models
    )
    return losses_df.select(
        stage.alias("stage"),
        version.alias("version_no"),
        "tree_no",
        "log_loss",
        "accuracy",
    )


def holdout_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC of each model version from its saved holdout scores."""
    return metrics.roc_auc(read_input(spark, data_dir, "holdout_scores"), VERSION_KEY)


def holdout_auc_approximate(
    spark: SparkSession, data_dir: str, max_width: float = 0.0015
) -> DataFrame:
    """Estimate each version's AUC from histograms, with bounds at most `max_width` apart."""
    holdout_df = read_input(spark, data_dir, "holdout_scores")
    return metrics.approximate_auc(holdout_df, VERSION_KEY, "example_id", max_width)


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix and accuracy of each model version on its holdout set."""
    return metrics.confusion(read_input(spark, data_dir, "holdout_scores"), VERSION_KEY)


def auc_gain_bootstrap(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    num_resamples: int = 200,
) -> DataFrame:
    """Bootstrap a confidence interval to distinguish each challenger's AUC gain from noise."""
    return comparison.bootstrap_gain(
        contenders(read_input(spark, data_dir, "stage_events")),
        read_input(spark, data_dir, "holdout_scores"),
        num_resamples,
        settings.data.seed,
        settings.promotion.min_auc_improvement,
    )


def promotion_replay(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Replay the promotion gate over each model's versions to show which would be promoted."""
    threshold = settings.promotion.min_auc_improvement
    return comparison.replay_promotion_gate(holdout_auc(spark, data_dir), threshold)
