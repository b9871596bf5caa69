"""Training and hyperparameter tuning jobs for the income classifier."""

import logging
from collections.abc import Sequence
from dataclasses import asdict, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwatch.config import DEFAULT_SETTINGS, ModelSettings, Settings
from driftwatch.functions.labels import predicted_class
from driftwatch.operators import boosting
from driftwatch.operators.metrics import confusion, model_aucs, roc_auc
from driftwatch.operators.sampling import stratified_split
from driftwatch.operators.trees import score
from driftwatch.plans.features import save_snapshot
from driftwatch.schema import LABEL
from driftwatch.session import create_dataframe, run_concurrently
from driftwatch.sources.inputs import read_input, read_inputs
from driftwatch.sources.registry import WritableRegistry
from driftwatch.sources.run_log import RunLog, new_run_id
from driftwatch.sources.table import Table
from driftwatch.sources.workspace import Workspace

log = logging.getLogger(__name__)

TUNING_SCHEMA = (
    "n_estimators int, max_depth int, learning_rate double, train_rows bigint, "
    "validation_rows bigint, validation_auc double, is_best boolean"
)


def train_classifier(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Train and evaluate the classifier, register it as challenger and save a drift baseline.

    Returns the prediction for each test row.
    """
    workspace = Workspace(spark, output_dir)
    run_id = new_run_id()
    train_df, test_df = read_inputs(
        spark, data_dir, "features_train", "features_test"
    ).values()
    registry = WritableRegistry(workspace, data_dir)
    version = train_and_register(train_df, test_df, registry, settings, run_id)
    scores_df = _test_scores_table(workspace, run_id).read()
    return scores_df.select(
        "row_id",
        LABEL,
        F.col("score").alias("prediction_proba"),
        predicted_class(F.col("score")).alias("prediction"),
        F.lit(str(version)).alias("model_version"),
    )


def train_and_register(
    train_df: DataFrame,
    test_df: DataFrame,
    registry: WritableRegistry,
    settings: Settings,
    run_id: str,
) -> int:
    """Execute one training run and return the registered model version.

    Registration is the last step, so an already registered run is complete and is skipped.
    """
    version = registry.version_of_run(settings.model.name, run_id)
    if version is not None:
        return version
    workspace = registry.workspace
    training = boosting.prepare(train_df)
    fit = _fit(training, settings.model, settings.data.seed, workspace)

    scores_df = score(test_df, {"score": fit.model}).withColumn("run_id", F.lit(run_id))
    saved_scores_df = _test_scores_table(workspace, run_id).replace(scores_df)
    auc_row, confusion_row, test_row_count, _ = run_concurrently(
        workspace.spark,
        lambda: roc_auc(saved_scores_df, ["run_id"]).first(),
        confusion(saved_scores_df).first,
        saved_scores_df.count,
        partial(save_snapshot, train_df, workspace, settings.data),
    )
    metrics = {
        "test_auc": auc_row.auc if auc_row else None,
        "test_accuracy": confusion_row.accuracy,
    }
    row_counts = {"train_rows": training.row_count, "test_rows": test_row_count}
    run_log = RunLog(workspace)
    run_log.save(run_id, "confusion_matrix", confusion_row.asDict())
    run_log.save(run_id, "feature_importances", fit.ranked_importances())
    run_log.log(
        run_id,
        {**_parameters(settings.model, settings.data.seed), **row_counts},
        metrics,
    )

    version = registry.register(settings.model.name, fit.model, run_id)
    log.info("Run %s registered version %d: %s", run_id, version, metrics)
    return version


def feature_importance(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Train the classifier and rank features by their share of the total split gain."""
    training = boosting.prepare(read_input(spark, data_dir, "features_train"))
    fit = _fit(
        training, settings.model, settings.data.seed, Workspace(spark, output_dir)
    )
    return create_dataframe(spark, fit.ranked_importances(), boosting.IMPORTANCE_LAYOUT)


def tune_classifier(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    tree_counts: Sequence[int] = (50, 200),
    depths: Sequence[int] = (3, 6),
) -> DataFrame:
    """Grid search tree count and depth, log every run and save the best model by validation AUC.

    One fit per depth is enough, since each smaller model is a prefix of the largest ensemble.
    """
    workspace = Workspace(spark, output_dir)
    data_settings = settings.data
    df = read_input(spark, data_dir, "features_train")
    train_df, val_df = stratified_split(
        df, "row_id", LABEL, data_settings.test_size, data_settings.seed
    )
    training = boosting.prepare(train_df)
    configs = [
        replace(settings.model, n_estimators=max(tree_counts), max_depth=d)
        for d in depths
    ]
    fits = run_concurrently(
        spark,
        *(partial(_fit, training, c, data_settings.seed, workspace) for c in configs),
    )

    trials, models = {}, {}
    for config, fit in zip(configs, fits):
        for tree_count in tree_counts:
            run_id = new_run_id()
            trials[run_id] = replace(config, n_estimators=tree_count)
            models[run_id] = fit.model.first(tree_count)
    aucs = model_aucs(val_df, models)
    best_run_id = min(
        trials,
        key=lambda r: (-(aucs[r] or 0), trials[r].n_estimators, trials[r].max_depth),
    )

    run_log, results = RunLog(workspace), []
    row_counts = {"train_rows": training.row_count, "validation_rows": val_df.count()}
    for run_id, config in trials.items():
        parameters = {**_parameters(config, data_settings.seed), **row_counts}
        metrics = {"validation_auc": aucs[run_id], "is_best": run_id == best_run_id}
        run_log.log(run_id, parameters, metrics)
        results.append(parameters | metrics)
    run_log.save(best_run_id, "model", models[best_run_id].nodes())
    training.dictionary.write.parquet(run_log.location(best_run_id, "dictionary"))
    return create_dataframe(spark, results, TUNING_SCHEMA)


def list_training_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the parameters and metrics of every run logged in an output directory."""
    return RunLog(Workspace(spark, data_dir)).by_run()


def _fit(
    training: boosting.TrainingSet,
    settings: ModelSettings,
    seed: int,
    workspace: Workspace,
) -> boosting.Fit:
    return boosting.fit(
        training, settings, seed, workspace.location(f"fits/{new_run_id()}")
    )


def _parameters(settings: ModelSettings, seed: int) -> dict:
    return {**asdict(settings), "loss": "logistic", "seed": seed}


def _test_scores_table(workspace: Workspace, run_id: str) -> Table:
    schema = f"run_id string, row_id bigint, {LABEL} int, score double"
    return workspace.table(f"runs/{run_id}/test_scores", schema)
