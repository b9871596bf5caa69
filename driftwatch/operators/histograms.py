"""Drift estimates from fixed-size histograms that can be merged across days, files and clusters.

Bin edges come from the baseline's percentiles. Each percentile has its own bin, so heavily tied
values are counted exactly and no other bin holds more than about 1.2% of the baseline. That also
bounds how far the binned Kolmogorov-Smirnov statistic can underestimate the exact one.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from driftwatch.operators.ordered import cumulative_window, with_bins

PERCENTILES = 100
RANK_ERROR = 0.001

Edges = Mapping[str, Sequence[float]]


def bin_edges(baseline: DataFrame, features: Sequence[str]) -> Edges:
    """Compute each feature's bin edges in a single pass over the baseline."""
    probabilities = [i / PERCENTILES for i in range(PERCENTILES + 1)]
    percentiles = baseline.approxQuantile(list(features), probabilities, RANK_ERROR)
    return {
        name: sorted({*cuts, *(math.nextafter(cut, math.inf) for cut in cuts)}) or [0.0]
        for name, cuts in zip(features, percentiles)
    }


def histograms(df: DataFrame, edges: Edges, by: Sequence[str] = ()) -> DataFrame:
    """Return the `count` of non-null values per group, `feature` and `bin`."""
    binned = with_bins(df, edges).selectExpr(
        *by, *(f"{name}_bin AS {name}" for name in edges)
    )
    unpivoted = binned.unpivot(list(by), list(edges), "feature", "bin").filter(
        "bin IS NOT NULL"
    )
    return unpivoted.groupBy(*by, "feature", "bin").count()


def estimate_ks(
    baseline: DataFrame, current: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Estimate the KS statistic per group and feature as the largest CDF gap at a bin edge."""
    by_feature = Window.partitionBy("feature")
    by_group = Window.partitionBy(*by, "feature")
    all_bins = (
        baseline.select("feature")
        .distinct()
        .selectExpr(
            "feature",
            f"explode(sequence(0, {2 * (PERCENTILES + 1)})) AS bin",
            "0L AS count",
        )
    )
    baseline_counts = (
        baseline.unionByName(all_bins)
        .groupBy("feature", "bin")
        .agg(F.sum("count").alias("r"))
        .withColumn(
            "running_r", F.sum("r").over(cumulative_window(by_feature.orderBy("bin")))
        )
        .withColumn("n", F.sum("r").over(by_feature))
    )
    cdf_gap = """greatest(abs(running_r / n - running_c / m),
        abs((running_r - r) / n - (running_c - count) / m))"""
    return (
        current.join(F.broadcast(baseline_counts), ["feature", "bin"])
        .withColumn(
            "running_c", F.sum("count").over(cumulative_window(by_group.orderBy("bin")))
        )
        .withColumn("m", F.sum("count").over(by_group))
        .groupBy(*by, "feature")
        .agg(
            F.max("n").alias("baseline_values"),
            F.max("m").alias("current_values"),
            F.expr(f"max({cdf_gap}) AS ks_statistic"),
        )
    )
