"""Find the smallest upward shift of a numeric feature that the drift monitor would flag.

Given the gaps between matching reference and current quantiles, the Wasserstein distance after a
shift s is the mean of |s - gap|. This is convex and piecewise linear in s, so the threshold
crossing can be computed analytically instead of by search.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftwatch.operators.distances import MIN_DEVIATION
from driftwatch.operators.drift import DISTANCE_THRESHOLD
from driftwatch.operators.ordered import (
    BLOCK,
    integer_block,
    prefix_scan,
    with_sorted_blocks,
)
from driftwatch.session import checkpoint


def min_detectable_shift(profile: DataFrame) -> DataFrame:
    """Return `min_shift` and the distance before and after it per feature of an integer profile."""
    numeric_counts = profile.filter("number IS NOT NULL").select(
        "feature",
        "number",
        integer_block(F.col("number")).alias(BLOCK),
        F.expr("in_reference AS r"),
        F.expr("in_current AS c"),
        F.expr("in_reference * number AS mass"),
    )
    cumulative_counts = prefix_scan(
        numeric_counts, ["feature"], ["number"], sums=["r", "c", "mass"]
    )
    cumulative_counts = checkpoint(
        cumulative_counts.filter("total_r > 0 AND total_c > 0")
    )
    variance = "sum(r * pow(number - total_mass / total_r, 2)) / sum(r)"
    stddevs = cumulative_counts.groupBy("feature").agg(
        F.expr(f"greatest(sqrt({variance}), {MIN_DEVIATION}D) AS deviation")
    )
    gaps = checkpoint(
        _quantile_gaps(cumulative_counts).join(F.broadcast(stddevs), "feature")
    )

    # Also evaluate the shifts adjacent to the solution to guard against rounding error.
    shifts_expr = "explode(array_distinct(array(0L, crossing - 1, crossing, crossing + 1))) AS shift"
    candidates = (
        _threshold_crossings(gaps)
        .selectExpr("feature", shifts_expr)
        .filter("shift >= 0")
    )
    flagged_shift = f"IF(distance >= {DISTANCE_THRESHOLD}D, shift, NULL)"
    return (
        gaps.join(F.broadcast(candidates), "feature")
        .groupBy("feature", "shift")
        .agg(F.expr("sum(share * abs(shift - gap)) / max(deviation) AS distance"))
        .groupBy("feature")
        .agg(
            F.expr(f"min({flagged_shift}) AS min_shift"),
            F.expr("min_by(distance, shift) AS base_distance"),
            F.expr(f"min_by(distance, {flagged_shift}) AS shifted_distance"),
        )
    )


def _quantile_gaps(cumulative_counts: DataFrame) -> DataFrame:
    """Return each `gap` (reference minus current) and the `share` of quantiles that have it.

    Each value's contribution is added at the start of its quantile range and removed at the end.
    """
    changes = cumulative_counts.selectExpr(
        "feature",
        """stack(4,
            (running_r - r) / total_r, number, running_r / total_r, -number,
            (running_c - c) / total_c, -number, running_c / total_c, number) AS (level, change)""",
    )
    level_changes = changes.groupBy("feature", "level").agg(
        F.sum("change").alias("change")
    )
    blocks = with_sorted_blocks(level_changes, ["feature", "level"])
    return (
        prefix_scan(blocks, ["feature"], ["level"], sums=["change"], previous=["level"])
        .filter("previous_level IS NOT NULL")
        .groupBy("feature", F.expr("running_change - change AS gap"))
        .agg(F.expr("sum(level - previous_level) AS share"))
    )


def _threshold_crossings(gaps: DataFrame) -> DataFrame:
    """Find each feature's first integer shift where the increasing distance meets the threshold.

    A convex piecewise linear function is the maximum of its segments' lines, so the result is the
    earliest crossing among those with positive slope.
    """
    blocks = gaps.withColumns(
        {BLOCK: integer_block(F.col("gap")), "pull": F.expr("share * gap")}
    )
    segments = prefix_scan(
        blocks, ["feature"], ["gap"], sums=["share", "pull"]
    ).selectExpr(
        "feature",
        f"{DISTANCE_THRESHOLD}D * deviation AS target",
        "2 * running_share - total_share AS slope",
        "total_pull - 2 * running_pull AS intercept",
    )
    return (
        segments.filter("slope > 1e-12")
        .groupBy("feature")
        .agg(F.expr("ceil(min((target - intercept) / slope)) AS crossing"))
    )
