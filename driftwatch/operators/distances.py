"""Exact two-sample statistics per feature, computed from value counts.

Notation, for the reference and current samples respectively: `n` and `m` are the non-null counts,
`r` and `c` are the row counts for a given value, and `p` and `q` are its relative frequencies.
`mass` is a numeric value multiplied by its row count.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftwatch.operators.lookup import Lookup
from driftwatch.operators.ordered import BLOCK, block_count, integer_block, prefix_scan
from driftwatch.operators.value_counts import IS_PRESENT, merge_counts
from driftwatch.session import checkpoint

# Lower bound on the reference standard deviation used to normalize the Wasserstein distance.
MIN_DEVIATION = 0.001

_VALUE_KEY = "coalesce('t' || text, 'n' || number, '') AS value"
_DIVERGENCE_TERM = """(IF(p > 0, p * ln(2 * p / (p + q)), 0)
    + IF(q > 0, q * ln(2 * q / (p + q)), 0)) / 2"""


def compute_drift_statistics(profile: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute counts and all test statistics for each group and feature in a profile.

    Spark prunes unused statistics. Those that need both samples are null if either is empty.
    Numeric values are sorted using the profile's blocks if present, otherwise as 32-bit integers.
    """
    group_cols = [*by, "feature"]
    counts = _with_blocks(profile).selectExpr(
        "*",
        f"{IS_PRESENT} AS present",
        f"IF({IS_PRESENT}, in_reference, 0) AS r",
        f"IF({IS_PRESENT}, in_current, 0) AS c",
        "in_reference * number AS mass",
    )
    frequencies = (
        prefix_scan(
            counts, group_cols, ["number"], sums=["r", "c", "mass"], previous=["number"]
        )
        .selectExpr("*", "nullif(total_r, 0) AS n", "nullif(total_c, 0) AS m")
        .selectExpr(
            "*",
            "r / n AS p",
            "c / m AS q",
            "abs((running_r - r) / n - (running_c - c) / m) AS gap_below",
        )
    )
    agg_exprs = (
        "sum(in_reference) AS reference_rows",
        "sum(in_current) AS current_rows",
        "sum(r) AS reference_values",
        "sum(c) AS current_values",
        "count_if(present) AS distinct_values",
        "count(number) AS distinct_numbers",
        "sum(p * pow(number - total_mass / n, 2)) AS variance",
        "sum(gap_below * (number - previous_number)) AS area",
        f"sum({_DIVERGENCE_TERM}) AS divergence",
        "max(IF(number IS NULL, NULL, gap_below)) AS ks_statistic",
        "sum(IF(r > 0, m * pow(q - p, 2) / p, 0)) AS chi_square",
        "sum(IF(r = 0, c, 0)) AS unseen_rows",
        "min(IF(present, struct(number, text, r, c), NULL)) AS lowest",
    )
    return _with_distances(
        frequencies.groupBy(*group_cols).agg(*map(F.expr, agg_exprs))
    )


def compute_group_distances(
    reference: DataFrame, current: DataFrame, by: str
) -> DataFrame:
    """Compute the distances between one reference and any number of groups from value counts.

    The reference is never replicated per group, since both distances are sums over a group's own
    values. For the Jensen-Shannon distance, all values missing from a group reduce to one term.
    """
    current = checkpoint(current)
    ref_stats = _cumulative_reference_stats(reference, current)
    counts = _with_blocks(current).selectExpr(
        by,
        "feature",
        BLOCK,
        "number",
        "rows",
        _VALUE_KEY,
        f"IF({IS_PRESENT}, rows, 0) AS c",
    )
    df = prefix_scan(counts, [by, "feature"], ["number"], sums=["c"])
    df = Lookup.of_stored(ref_stats.drop("number")).join(
        df, ["feature", "value"], "left", by
    )
    frequencies = _with_transport_costs(df, ref_stats, by).selectExpr(
        "*", "r / n AS p", "try_divide(c, total_c) AS q"
    )
    unseen_count = "count_if(r = 0 AND number IS NOT NULL)"
    missing_values_term = f"(1 - sum(r) / max(n)) * {math.log(2) / 2}D"
    agg_exprs = (
        "sum(rows) AS current_rows",
        "coalesce(max(n), 0) AS reference_values",
        "sum(c) AS current_values",
        f"coalesce(max(known_numbers), 0) + {unseen_count} AS distinct_numbers",
        "max(variance) AS variance",
        "sum(cost_to_last - cost_to_first) / max(n) AS area",
        f"sum({_DIVERGENCE_TERM}) + {missing_values_term} AS divergence",
    )
    return _with_distances(
        frequencies.groupBy(by, "feature").agg(*map(F.expr, agg_exprs))
    )


def _cumulative_reference_stats(reference: DataFrame, current: DataFrame) -> DataFrame:
    """Compute the reference count, running count and running mass per value in either sample."""
    counts = _with_blocks(
        merge_counts(reference, current).filter(IS_PRESENT)
    ).selectExpr(
        "feature",
        BLOCK,
        "number",
        _VALUE_KEY,
        "in_reference AS r",
        "in_reference * number AS mass",
    )
    cumulative = checkpoint(
        prefix_scan(counts, ["feature"], ["number"], sums=["r", "mass"])
    )
    feature_stats = (
        cumulative.filter("r > 0")
        .groupBy("feature")
        .agg(
            F.expr("sum(r) AS n"),
            F.expr("count(number) AS known_numbers"),
            F.expr(
                "sum(r * pow(number - total_mass / total_r, 2)) / sum(r) AS variance"
            ),
        )
    )
    ref_stats = cumulative.join(F.broadcast(feature_stats), "feature")
    return checkpoint(ref_stats.drop("mass", "total_r", "total_mass"))


def _with_transport_costs(df: DataFrame, ref_stats: DataFrame, by: str) -> DataFrame:
    """Add `cost_to_first` and `cost_to_last`, whose difference is a value's Wasserstein term.

    Each value in a group maps to the reference rows between two ranks, and its term is the cost of
    transporting those rows to it. Cumulative reference mass is linear between integer ranks, so the
    cost from the value's own rank in the reference to either endpoint takes one lookup.
    """
    mass_by_rank = Lookup.of_stored(
        ref_stats.filter("r > 0 AND number IS NOT NULL").selectExpr(
            "feature",
            "explode(sequence(running_r - r, running_r - 1)) AS whole_rank",
            "number AS slope",
            "running_mass - running_r * number AS intercept",
        )
    )
    integer_rank = F.expr("IF(number IS NULL, -1, least(floor(rank), n - 1))")
    mass_delta = "(intercept + slope * rank - running_mass)"
    rank_delta = "(rank - running_r)"
    cost = F.expr(f"signum({rank_delta}) * ({mass_delta} - number * {rank_delta})")
    for name, running_count in (
        ("cost_to_first", "running_c - c"),
        ("cost_to_last", "running_c"),
    ):
        rank = F.expr(f"try_divide(double({running_count}) * n, total_c)")
        ranked = df.withColumn("rank", rank).withColumn("whole_rank", integer_rank)
        joined = mass_by_rank.join(ranked, ["feature", "whole_rank"], "left", by)
        df = joined.withColumn(name, cost).drop("slope", "intercept")
    return df


def _with_blocks(counts: DataFrame) -> DataFrame:
    number_block = (
        F.col(BLOCK) if BLOCK in counts.columns else integer_block(F.col("number"))
    )
    # No statistic depends on the order of text values, so they can be hash-partitioned.
    text_block = F.pmod(F.xxhash64("text"), F.lit(block_count(counts.sparkSession)))
    block = F.when(F.col("text").isNull(), number_block).otherwise(text_block)
    return counts.withColumn(BLOCK, block)


def _with_distances(statistics: DataFrame) -> DataFrame:
    has_both_samples = "reference_values > 0 AND current_values > 0"
    stddev = f"greatest(sqrt(variance), {MIN_DEVIATION}D)"
    return statistics.selectExpr(
        "* EXCEPT (area, variance, divergence)",
        f"IF({has_both_samples}, greatest(area, 0) / {stddev}, NULL) AS wasserstein",
        f"IF({has_both_samples}, sqrt(greatest(divergence, 0)), NULL) AS jensen_shannon",
    )
