"""Exact Wasserstein distance between each day's scores and a trailing baseline window.

The distance is the area between two empirical CDFs. Using summation by parts, each score
contributes its value times the decrease in the absolute CDF gap at that score. In a score range
where the CDFs can't cross, these terms reduce to a difference of two simple sums. Only the scores
in the remaining ranges need sorting, and the result is still exact.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from driftwatch.functions.times import to_event_date
from driftwatch.operators.distances import MIN_DEVIATION
from driftwatch.operators.drift import DISTANCE_THRESHOLD
from driftwatch.operators.lookup import Lookup
from driftwatch.operators.ordered import cumulative_window
from driftwatch.session import checkpoint, get_shuffle_partitions

# Limits each range to at most 100,000 distinct 32-bit floats, however skewed the scores are.
RANGES_PER_DOUBLING = 128

# Target number of rows per task when sorting scores.
ROWS_PER_TASK = 500_000

_CHECK_KEY = ("model_version", "event_date")
_SIDES = ("baseline", "current")
_RANGE_COUNT_COLUMNS = (
    "baseline_rows",
    "current_rows",
    "baseline_below",
    "current_below",
)
_RANGE_SCORE_COLUMNS = ("range_no", *_CHECK_KEY, *_RANGE_COUNT_COLUMNS, "score")


def score_drift(log_df: DataFrame, baseline_days: int) -> DataFrame:
    """Compute drift for each model version and day that has both current and baseline scores."""
    scores = log_df.filter("abs(prediction_proba) < double('Infinity')").select(
        "inference_id",
        "model_version",
        to_event_date("logged_at").alias("scored_on"),
        F.col("prediction_proba").cast("double").alias("score"),
    )
    scores = scores.withColumn("range_no", _range_number(F.col("score")))
    ranges = checkpoint(_summarize_ranges(scores, baseline_days))
    crossing_areas_df = _areas_by_score(
        scores, ranges.filter("area IS NULL"), baseline_days
    )
    variance_sql = "greatest(mean_square - baseline_mean * baseline_mean, 0)"
    return (
        ranges.unionByName(crossing_areas_df, allowMissingColumns=True)
        .groupBy(*_CHECK_KEY)
        .agg(
            *(F.expr(f"sum({side}) AS {side}_rows") for side in _SIDES),
            *(
                F.expr(f"sum({side}_sum) / sum({side}) AS {side}_mean")
                for side in _SIDES
            ),
            F.expr("sum(baseline_squares) / sum(baseline) AS mean_square"),
            F.expr("greatest(sum(area), 0) AS area"),
        )
        .withColumn(
            "distance",
            F.expr(f"area / greatest(sqrt({variance_sql}), {MIN_DEVIATION}D)"),
        )
        .withColumn("drifted", F.col("distance") >= DISTANCE_THRESHOLD)
        .drop("mean_square", "area")
    )


def _range_number(score: Column) -> Column:
    """Map a score to a non-decreasing, log-scale range index. The smallest float32 is 2 ** -149."""
    biased_log2 = F.coalesce(F.log2(F.abs(score)) + 150, F.lit(0))
    return (F.signum(score) * biased_log2 * RANGES_PER_DOUBLING).cast("int")


def _summarize_ranges(scores: DataFrame, baseline_days: int) -> DataFrame:
    """Count the baseline and current rows in and below each range, per drift check.

    Also computes the range's `area`, which is null if the CDFs may cross within it.
    """
    daily_df = scores.groupBy("model_version", "scored_on", "range_no").agg(
        F.count("*").alias("rows"),
        F.sum("score").alias("total"),
        F.expr("sum(score * score) AS squares"),
    )
    ranges = (
        daily_df.selectExpr("*", f"explode(sequence(0, {baseline_days})) AS days_later")
        .groupBy(
            "model_version", F.expr("scored_on + days_later AS event_date"), "range_no"
        )
        .agg(
            F.expr("sum(IF(days_later > 0, rows, 0)) AS baseline"),
            F.expr("sum(IF(days_later > 0, total, 0)) AS baseline_sum"),
            F.expr("sum(IF(days_later > 0, squares, 0)) AS baseline_squares"),
            F.expr("sum(IF(days_later = 0, rows, 0)) AS current"),
            F.expr("sum(IF(days_later = 0, total, 0)) AS current_sum"),
        )
    )
    check_window = Window.partitionBy(*_CHECK_KEY)
    running_window = cumulative_window(check_window.orderBy("range_no"))
    count_cols = {f"{side}_rows": F.sum(side).over(check_window) for side in _SIDES}
    count_cols |= {
        f"{side}_below": F.sum(side).over(running_window) - F.col(side)
        for side in _SIDES
    }
    area_sql = """CASE
        WHEN baseline_below / baseline_rows >= (current_below + current) / current_rows
            THEN current_sum / current_rows - baseline_sum / baseline_rows
        WHEN current_below / current_rows >= (baseline_below + baseline) / baseline_rows
            THEN baseline_sum / baseline_rows - current_sum / current_rows
    END"""
    return (
        ranges.withColumns(count_cols)
        .filter("baseline_rows > 0 AND current_rows > 0")
        .withColumn("area", F.expr(area_sql))
    )


def _join_scores_to_ranges(
    scores: DataFrame, ranges: DataFrame, baseline_days: int
) -> DataFrame:
    """Join each score to every check covering its range, with 0/1 `baseline` and `current` counts."""
    lookup_df = ranges.selectExpr(
        *_CHECK_KEY,
        "range_no",
        *_RANGE_COUNT_COLUMNS,
        f"explode(sequence(event_date - {baseline_days}, event_date)) AS scored_on",
    )
    return (
        Lookup.of_stored(lookup_df)
        .join(
            scores, ["model_version", "scored_on", "range_no"], "inner", "inference_id"
        )
        .selectExpr(
            *_RANGE_SCORE_COLUMNS,
            "int(scored_on < event_date) AS baseline",
            "int(scored_on = event_date) AS current",
        )
    )


def _dealt_by_range(
    scores: DataFrame, ranges: DataFrame, baseline_days: int
) -> DataFrame:
    """Repartition the scores in the given ranges so partition size doesn't grow with the log.

    Equal scores are pre-aggregated only in ranges too large for one task, where most must be
    duplicates. Elsewhere, that would hold nearly every score in a hash table, once per check.
    """
    row_count = F.col("baseline") + F.col("current")
    is_oversized = row_count > ROWS_PER_TASK
    estimated_rows, num_oversized = ranges.agg(
        F.zeroifnull(F.sum(F.least(row_count, F.lit(ROWS_PER_TASK)))),
        F.count_if(is_oversized),
    ).first()
    counts_df = _join_scores_to_ranges(
        scores, ranges.filter(~is_oversized), baseline_days
    )
    if num_oversized:
        counts_df = counts_df.unionByName(
            _join_scores_to_ranges(scores, ranges.filter(is_oversized), baseline_days)
            .groupBy(*_RANGE_SCORE_COLUMNS)
            .agg(*(F.sum(side).alias(side) for side in _SIDES))
        )
    num_partitions = max(
        math.ceil(estimated_rows / ROWS_PER_TASK),
        get_shuffle_partitions(scores.sparkSession),
    )
    return counts_df.repartition(num_partitions, "range_no", *_CHECK_KEY)


def _areas_by_score(
    scores: DataFrame, ranges: DataFrame, baseline_days: int
) -> DataFrame:
    """Compute the contribution of each score in the given ranges to each check's `area`.

    Tied scores need no tiebreaker, because their terms sum to the same value in any order.
    """
    counts_df = _dealt_by_range(scores, ranges, baseline_days)
    running_window = cumulative_window(
        Window.partitionBy("range_no", *_CHECK_KEY).orderBy("score")
    )
    running_counts = {
        side: F.col(f"{side}_below") + F.sum(side).over(running_window)
        for side in _SIDES
    }
    cdf_gap = running_counts["baseline"] / F.col("baseline_rows") - running_counts[
        "current"
    ] / F.col("current_rows")
    step_sql = "baseline / baseline_rows - current / current_rows"
    return counts_df.withColumn("gap", cdf_gap).selectExpr(
        *_CHECK_KEY, f"score * (abs(gap - ({step_sql})) - abs(gap)) AS area"
    )
