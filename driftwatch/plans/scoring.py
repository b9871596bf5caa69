"""Batch scoring jobs that use registered models."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwatch.config import DEFAULT_SETTINGS, Settings
from driftwatch.functions.labels import income_label, is_shadow, predicted_class
from driftwatch.functions.times import to_event_date
from driftwatch.operators.cleaning import clean_features, fill_features
from driftwatch.operators.trees import score
from driftwatch.session import create_dataframe
from driftwatch.sources.feature_store import INFERENCES, FeatureStore
from driftwatch.sources.inputs import read_input
from driftwatch.sources.registry import Registry
from driftwatch.sources.workspace import Workspace

log = logging.getLogger(__name__)

SCORES_SCHEMA = (
    "record_id bigint, prediction int, prediction_proba double, income_label string, "
    "model_version string"
)
REPLAY_SCHEMA = (
    "event_date date, row_count bigint, champion_positive bigint, challenger_positive bigint, "
    "diverged bigint, divergence_rate double, mean_proba_gap double"
)


def score_raw_records(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Clean each raw record, score it with the champion, and write the class and probability."""
    cleaned_df = clean_features(read_input(spark, data_dir, "census_raw"))
    scored_df = with_champion_scores(
        cleaned_df, Registry(spark, data_dir), settings.model.name
    )
    if scored_df is None:
        return create_dataframe(spark, [], SCORES_SCHEMA)
    predictions_df = scored_df.withColumns(
        {
            "prediction_proba": F.round("prediction_proba", 4),
            "income_label": income_label(F.col("prediction")),
        }
    )
    return (
        Workspace(spark, output_dir)
        .table("raw_scores", SCORES_SCHEMA)
        .replace(predictions_df)
    )


def score_batch_to_log(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    tag: str = "",
) -> DataFrame:
    """Score the test table with the champion and append the results to the inference log.

    Rows from the input log are imported first. The batch `tag` makes reruns idempotent.
    """
    store = FeatureStore(Workspace(spark, output_dir))
    store.take_over_log(data_dir)
    batch_df = read_input(spark, data_dir, "features_test")
    scored_df = with_champion_scores(
        batch_df, Registry(spark, data_dir), settings.model.name
    )
    if scored_df is None:
        appended_df = store.read(INFERENCES).filter("false")
    else:
        appended_df = store.log_inferences(
            scored_df, ["row_id"], settings.scoring.run_at, tag
        )
    log_row_count = F.lit(store.inference_count()).cast("bigint")
    output_df = appended_df.drop("request_id", "caller_id", "scored_here", "event_date")
    return output_df.withColumn("log_rows", log_row_count)


def replay_challenger(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Rescore all production traffic with champion and challenger to show a promotion's impact."""
    registry = Registry(spark, data_dir)
    versions = registry.contenders(settings.model.name)
    if None in versions:
        log.warning("Nothing to compare: %s", versions)
        return create_dataframe(spark, [], REPLAY_SCHEMA)
    traffic_df = fill_features(
        read_input(spark, data_dir, "inference_log").filter(~is_shadow())
    )
    champion_pred, challenger_pred = (
        predicted_class(F.col(role)) for role in versions._fields
    )
    return (
        score(traffic_df, registry.load_each(settings.model.name, versions._asdict()))
        .groupBy(to_event_date("logged_at"))
        .agg(
            F.count("*").alias("row_count"),
            F.sum(champion_pred).alias("champion_positive"),
            F.sum(challenger_pred).alias("challenger_positive"),
            F.count_if(champion_pred != challenger_pred).alias("diverged"),
            (F.count_if(champion_pred != challenger_pred) / F.count("*")).alias(
                "divergence_rate"
            ),
            F.expr("avg(abs(champion - challenger)) AS mean_proba_gap"),
        )
    )


def with_champion_scores(
    df: DataFrame, registry: Registry, model_name: str
) -> DataFrame | None:
    """Add the champion's probability, class and version; log an error and return None if absent."""
    version = registry.contenders(model_name).champion
    if version is None:
        log.error("Nothing is scored: %s has no champion", model_name)
        return None
    return score(
        df, {"prediction_proba": registry.load(model_name, version)}
    ).withColumns(
        {
            "prediction": predicted_class(F.col("prediction_proba")),
            "model_version": F.lit(str(version)),
        }
    )
