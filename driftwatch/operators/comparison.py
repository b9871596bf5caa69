"""Champion/challenger comparison: the AUC promotion gate and analyses of the AUC gain."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from driftwatch.functions.draws import draw
from driftwatch.operators.lookup import Lookup
from driftwatch.operators.metrics import auc_from_counts, count_scores
from driftwatch.operators.resampling import resampled_counts
from driftwatch.operators.trees import Model, score
from driftwatch.schema import LABEL
from driftwatch.session import checkpoint

COMPARISON_SCHEMA = (
    "model_name string, production_version bigint, staging_version bigint, production_auc double, "
    "staging_auc double"
)
EVALUATION_SCHEMA = (
    f"{COMPARISON_SCHEMA}, improvement double, threshold double, should_promote boolean"
)

_COMPARED_STAGES = ("production", "staging")


def apply_promotion_gate(comparisons_df: DataFrame, threshold: float) -> DataFrame:
    """Decide promotion from unrounded AUCs. A missing champion counts as AUC 0; a null AUC fails."""
    return (
        comparisons_df.withColumn(
            "production_auc",
            F.expr("IF(production_version IS NULL, 0D, production_auc)"),
        )
        .withColumn("improvement", F.expr("staging_auc - production_auc"))
        .withColumns(
            {
                "threshold": F.lit(float(threshold)),
                "should_promote": _meets_threshold(threshold),
            }
        )
    )


def with_holdout_aucs(model_pairs_df: DataFrame, holdout_df: DataFrame) -> DataFrame:
    """Add each model's champion and challenger AUCs, computed from their saved holdout scores."""
    counts_df = count_scores(
        _join_holdout_scores(model_pairs_df, holdout_df), ["model_name", "side"]
    )
    stage_aucs_df = auc_from_counts(checkpoint(counts_df), ["model_name", "side"])
    aucs_df = stage_aucs_df.groupBy("model_name").agg(*_pivot_by_stage("auc"))
    return model_pairs_df.join(aucs_df, "model_name", "left")


def compare_by_segment(
    rows: DataFrame,
    champion: Model,
    challenger: Model,
    features: Sequence[str],
    threshold: float,
) -> DataFrame:
    """Compute both models' AUC for each value of each feature, scoring every row only once."""
    scored_df = (
        score(rows, dict(zip(_COMPARED_STAGES, (champion, challenger))))
        .unpivot([LABEL, *_COMPARED_STAGES], list(features), "feature", "segment")
        .unpivot([LABEL, "feature", "segment"], list(_COMPARED_STAGES), "side", "score")
    )
    group_keys = ["feature", "segment", "side"]
    return (
        auc_from_counts(checkpoint(count_scores(scored_df, group_keys)), group_keys)
        .groupBy("feature", "segment")
        .agg(
            F.expr("max(positives + negatives) AS row_count"),
            F.expr("max(positives) AS positives"),
            *_pivot_by_stage("auc"),
        )
        .withColumn("improvement", F.expr("staging_auc - production_auc"))
        .withColumn("passes_gate", _meets_threshold(threshold))
    )


def bootstrap_gain(
    model_pairs_df: DataFrame,
    holdout_df: DataFrame,
    num_resamples: int,
    seed: int,
    threshold: float,
) -> DataFrame:
    """Compute each challenger's AUC gain on shared examples, with a 95% bootstrap interval."""
    examples_df = (
        _join_holdout_scores(model_pairs_df.dropna(), holdout_df)
        .groupBy("model_name", "example_id")
        .agg(
            *_pivot_by_stage("score"),
            F.expr(f"max(IF(side = 'production', {LABEL}, NULL)) AS {LABEL}"),
        )
        .dropna()
        .select(
            "model_name",
            draw("example_id", seed, "resample").alias("draw"),
            F.expr(f"{LABEL} = 1 AS positive"),
            *(F.expr(f"{stage}_score AS {stage}") for stage in _COMPARED_STAGES),
        )
        .unpivot(
            ["model_name", "draw", "positive"], list(_COMPARED_STAGES), "side", "score"
        )
    )
    group_keys = ["model_name", "side", "resample"]
    counts_df = (
        resampled_counts(examples_df, ["model_name", "side"], num_resamples)
        .groupBy(*group_keys, "score")
        .agg(
            *(F.sum(name).alias(name) for name in ("positives", "negatives", "excess"))
        )
    )
    intervals_df = (
        auc_from_counts(checkpoint(counts_df), group_keys)
        .groupBy("model_name", "resample")
        .agg(F.expr("max(positives + negatives) AS examples"), *_pivot_by_stage("auc"))
        .withColumn("gain", F.expr("staging_auc - production_auc"))
        .groupBy("model_name")
        .agg(
            F.expr("max(IF(resample = 0, examples, NULL)) AS example_count"),
            F.expr("max(IF(resample = 0, gain, NULL)) AS improvement"),
            F.expr("percentile(IF(resample > 0, gain, NULL), 0.025) AS gain_low"),
            F.expr("percentile(IF(resample > 0, gain, NULL), 0.975) AS gain_high"),
        )
        .filter("improvement IS NOT NULL")
    )
    return model_pairs_df.join(intervals_df, "model_name").withColumn(
        "clears_gate", _meets_threshold(threshold, "gain_low")
    )


def replay_promotion_gate(aucs_df: DataFrame, threshold: float) -> DataFrame:
    """Replay the gate over each model's versions in order, comparing each to the last one promoted.

    The replay is inherently sequential, but processes only one AUC per registered version.
    """

    def should_promote(challenger: Column, champion: Column) -> Column:
        return F.coalesce(challenger.auc - champion.auc >= threshold, F.lit(False))

    prior_window = Window.partitionBy("model_name").orderBy("version_no")
    prior_window = prior_window.rowsBetween(Window.unboundedPreceding, -1)
    current = F.struct("version_no", "auc")
    champion = F.col("champion")
    last_promoted = F.aggregate(
        F.collect_list(current).over(prior_window),
        F.expr("struct(bigint(NULL) AS version_no, 0D AS auc)"),
        lambda acc, version: F.when(should_promote(version, acc), version).otherwise(
            acc
        ),
    )
    return aucs_df.withColumn("champion", last_promoted).select(
        "model_name",
        "version_no",
        "auc",
        champion.version_no.alias("champion_before"),
        champion.auc.alias("champion_auc"),
        should_promote(current, champion).alias("promoted"),
        F.when(should_promote(current, champion), current)
        .otherwise(champion)
        .version_no.alias("champion_after"),
    )


def _join_holdout_scores(model_pairs_df: DataFrame, holdout_df: DataFrame) -> DataFrame:
    """Return the non-null champion and challenger holdout scores, with the stage in `side`."""
    versions_df = model_pairs_df.selectExpr(
        "model_name", *(f"{s}_version AS {s}" for s in _COMPARED_STAGES)
    )
    stage_lookup = Lookup.of(
        versions_df.unpivot(
            "model_name", list(_COMPARED_STAGES), "side", "version_no"
        ).dropna()
    )
    scored_df = holdout_df.filter("score IS NOT NULL")
    return stage_lookup.join(
        scored_df, ["model_name", "version_no"], "inner", "example_id"
    )


def _pivot_by_stage(column: str) -> list[Column]:
    return [
        F.expr(f"max(IF(side = '{s}', {column}, NULL)) AS {s}_{column}")
        for s in _COMPARED_STAGES
    ]


def _meets_threshold(threshold: float, gain_column: str = "improvement") -> Column:
    return F.coalesce(F.col(gain_column) >= threshold, F.lit(False))
