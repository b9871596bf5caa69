"""Binary classification metrics: ROC AUC, the confusion matrix and log loss.

AUC is the fraction of (positive, negative) pairs in which the positive scores higher, with ties
counting as half. It is computed from counts per distinct score, without materializing the pairs.
"""

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from driftwatch.functions.labels import predicted_class
from driftwatch.operators.lookup import Lookup
from driftwatch.operators.ordered import BLOCK, with_quantile_blocks, cumulative_window
from driftwatch.operators.trees import Model, prepare_scoring, score
from driftwatch.schema import LABEL
from driftwatch.session import checkpoint

AUC_BINS = 4096

_AUC = "try_divide(wins, double(positives) * negatives)"
_CLASS_SUMS = ("sum(positives) AS positives", "sum(negatives) AS negatives")


def count_scores(scored_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Count `positives` and `negatives` per group and distinct `score`."""
    return scored_df.groupBy(*group_cols, "score").agg(
        F.expr(f"count_if({LABEL} = 1) AS positives"),
        F.expr(f"count_if({LABEL} = 0) AS negatives"),
    )


def roc_auc(scored_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute the exact `auc` and the `positives`, `negatives` and `unscored` counts per group.

    The AUC is null if either class is missing. The input is scanned once; later steps use only the
    aggregated counts.
    """
    return auc_from_counts(checkpoint(count_scores(scored_df, group_cols)), group_cols)


def auc_from_counts(counts_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute the same result as `roc_auc` from class counts per group and score.

    A row may also represent a run of adjacent scores. Its `excess` must then hold the number of
    concordant pairs in the run minus half of all the run's (positive, negative) pairs.
    """
    return _auc_by_blocks(with_quantile_blocks(counts_df, "score"), group_cols)


def model_aucs(df: DataFrame, models: Mapping[str, Model]) -> dict[str, float | None]:
    """Return each model's exact AUC on labelled data, scoring all models in one pass."""
    scored_df = score(df, models).unpivot([LABEL], list(models), "model", "score")
    auc_df = roc_auc(scored_df, ["model"])
    return dict.fromkeys(models) | dict(auc_df.select("model", "auc").take(len(models)))


def approximate_auc(
    scored_df: DataFrame, group_cols: Sequence[str], row_id: str, max_width: float
) -> DataFrame:
    """Estimate the AUC per group, with guaranteed bounds at most `max_width` apart.

    A histogram resolves every pair except those within a bin that holds several distinct scores.
    This is usually precise enough. Only bins whose unresolved pairs exceed their share of
    `max_width` are rescanned and computed exactly.
    """
    binned_df = scored_df.filter("score IS NOT NULL").withColumn(
        "bin", F.expr(f"int(least(greatest(score, 0), 1) * {AUC_BINS})")
    )
    group_window = Window.partitionBy(*group_cols)
    histogram_df = checkpoint(
        binned_df.groupBy(*group_cols, "bin")
        .agg(
            F.expr(f"count_if({LABEL} = 1) AS positives"),
            F.expr(f"count_if({LABEL} = 0) AS negatives"),
            F.expr("min(score) < max(score) AS mixed"),
        )
        .withColumn(
            "open_pairs", F.expr("IF(mixed, double(positives) * negatives, 0D)")
        )
        .withColumns(
            {
                f"all_{c}": F.sum(c).over(group_window)
                for c in ("positives", "negatives", "open_pairs")
            }
        )
    )
    bins_to_refine_df = histogram_df.filter(
        f"""all_open_pairs > {max_width}D * all_positives * all_negatives AND open_pairs > {max_width}D
            * (double(positives) * all_negatives + double(negatives) * all_positives) / 2"""
    ).select(*group_cols, "bin")
    bins_df = histogram_df.withColumn(
        "wins", F.expr("double(positives) * negatives / 2")
    )
    if not bins_to_refine_df.isEmpty():
        bin_rows_df = Lookup.of_stored(bins_to_refine_df).join(
            binned_df, [*group_cols, "bin"], "left_semi", row_id
        )
        exact_auc_df = roc_auc(bin_rows_df, [*group_cols, "bin"]).select(
            *group_cols, "bin", "auc"
        )
        bins_df = bins_df.join(exact_auc_df, [*group_cols, "bin"], "left").withColumns(
            {
                "wins": F.expr("coalesce(auc * positives * negatives, wins)"),
                "open_pairs": F.expr("IF(auc IS NULL, open_pairs, 0D)"),
            }
        )
    error_margin = "try_divide(open_pairs / 2, double(positives) * negatives)"
    return _merge_score_ranges(bins_df, group_cols, "bin", "open_pairs").selectExpr(
        *group_cols,
        "positives + negatives AS scored_rows",
        f"{_AUC} AS auc_estimate",
        f"{_AUC} - {error_margin} AS auc_low",
        f"{_AUC} + {error_margin} AS auc_high",
    )


def confusion(scored_df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute the confusion matrix and accuracy per group, ignoring null scores."""
    cells = {
        "true_negatives": (0, 0),
        "false_positives": (0, 1),
        "false_negatives": (1, 0),
        "true_positives": (1, 1),
    }
    return (
        scored_df.withColumn("predicted", predicted_class(F.col("score")))
        .groupBy(*group_cols)
        .agg(
            *(
                F.expr(
                    f"count_if({LABEL} = {label} AND predicted = {predicted}) AS {name}"
                )
                for name, (label, predicted) in cells.items()
            ),
            F.expr(f"avg(int({LABEL} = predicted)) AS accuracy"),
        )
    )


def loss_after_each_tree(df: DataFrame, models: Mapping[str, Model]) -> DataFrame:
    """Compute log loss and accuracy per `model` and `tree_no`, using the trees up to that one.

    Each batch is aggregated in the task that scores it, so rows are never duplicated per tree.
    """
    df, scorer = prepare_scoring(df, models)

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels, *features = batch.columns
            is_positive = labels.to_numpy(zero_copy_only=False) == 1
            partial_sums = []
            for name, tree_no, margins in scorer.running_margins(features):
                # Use the margin so the loss stays finite when a probability rounds to 0 or 1.
                loss = np.logaddexp(0, np.where(is_positive, -margins, margins)).sum()
                num_correct = ((1 / (1 + np.exp(-margins)) > 0.5) == is_positive).sum()
                partial_sums.append(
                    dict(
                        model=name,
                        tree_no=tree_no,
                        rows=len(batch),
                        loss=loss,
                        hits=num_correct,
                    )
                )
            yield pa.RecordBatch.from_pylist(partial_sums)

    return (
        df.select(LABEL, *scorer.features)
        .mapInArrow(
            aggregate_batches,
            "model string, tree_no bigint, rows bigint, loss double, hits bigint",
        )
        .groupBy("model", "tree_no")
        .agg(
            F.expr("sum(loss) / sum(rows) AS log_loss"),
            F.expr("sum(hits) / sum(rows) AS accuracy"),
        )
    )


def _auc_by_blocks(counts_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    excess_sql = "excess" if "excess" in counts_df.columns else "0"
    score_stats_df = counts_df.selectExpr(
        *group_cols,
        BLOCK,
        "score",
        "IF(score IS NULL, 0, positives) AS positives",
        "IF(score IS NULL, 0, negatives) AS negatives",
        "IF(score IS NULL, positives + negatives, 0) AS unscored",
        f"IF(score IS NULL, 0, double(positives) * negatives / 2 + {excess_sql}) AS wins",
    )
    block_stats_df = _merge_score_ranges(
        score_stats_df, [BLOCK, *group_cols], "score", "unscored"
    )
    return _merge_score_ranges(
        block_stats_df, group_cols, BLOCK, "unscored"
    ).selectExpr(*group_cols, "positives", "negatives", "unscored", f"{_AUC} AS auc")


def _merge_score_ranges(
    ranges_df: DataFrame, group_cols: Sequence[str], order_col: str, extra_col: str
) -> DataFrame:
    """Merge score ranges, adding to `wins` each positive paired with a lower range's negative."""
    running_window = cumulative_window(
        Window.partitionBy(*group_cols).orderBy(order_col)
    )
    negatives_below = F.sum("negatives").over(running_window) - F.col("negatives")
    agg_exprs = (
        *_CLASS_SUMS,
        f"sum({extra_col}) AS {extra_col}",
        "sum(wins + positives * lower) AS wins",
    )
    return (
        ranges_df.withColumn("lower", negatives_below.cast("double"))
        .groupBy(*group_cols)
        .agg(*map(F.expr, agg_exprs))
    )
