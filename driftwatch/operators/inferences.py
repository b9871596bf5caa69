"""Inference log transformations: time filters, deduplication and shadow prediction pairing."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftwatch.functions.labels import (
    DIVERGENCE_GAUGE,
    RED_THRESHOLDS,
    is_shadow,
    severity,
)
from driftwatch.functions.times import timestamp_literal
from driftwatch.operators.ordered import (
    prefix_scan,
    with_sorted_blocks,
    top_n_per_group,
)

PAIR_COUNTS = ("count(*) AS pair_count", "count_if(diverged) AS diverged")


def filter_time_range(
    log: DataFrame, start: datetime, end: datetime | None = None
) -> DataFrame:
    """Filter to rows logged in [`start`, `end`), pruning `event_date` partitions if present."""
    log = log.filter(F.col("logged_at") >= timestamp_literal(start))
    if end is not None:
        log = log.filter(F.col("logged_at") < timestamp_literal(end))
    if "event_date" in log.columns:
        first, last = (
            timestamp_literal(ts).cast("date") for ts in (start, end or datetime.max)
        )
        log = log.filter(F.col("event_date").between(first, last))
    return log


def filter_recent_days(log: DataFrame, as_of: datetime, days: int) -> DataFrame:
    """Filter to rows logged since `days` days before `as_of`, including any after `as_of`."""
    return filter_time_range(log, as_of - timedelta(days=days))


def deduplicate_inferences(
    log: DataFrame, extra_keys: Sequence[Column | str] = ()
) -> DataFrame:
    """Keep the row with the lowest `inference_id` per request, and all rows with no request ID."""
    fallback_key = F.expr("IF(request_id IS NULL, inference_id, NULL)")
    return top_n_per_group(
        log, [*extra_keys, "request_id", fallback_key], ["inference_id"], 1
    ).drop("_rank")


def shadow_pairs(log: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return one row per request scored by both champion and challenger, with a `diverged` flag.

    Each side uses its first record with a prediction; `logged_at` comes from the production record.
    """
    scored = log.filter(
        "request_id IS NOT NULL AND prediction IS NOT NULL"
    ).withColumns(
        {
            "production_id": F.when(~is_shadow(), F.col("inference_id")),
            "shadow_id": F.when(is_shadow(), F.col("inference_id")),
        }
    )
    exprs = (
        "min_by(model_version, production_id) AS production_version",
        "min_by(model_version, shadow_id) AS shadow_version",
        "min_by(logged_at, production_id) AS logged_at",
        "min_by(prediction, production_id) != min_by(prediction, shadow_id) AS diverged",
    )
    return (
        scored.groupBy("request_id", *by)
        .agg(*map(F.expr, exprs))
        .filter("diverged IS NOT NULL")
    )


def with_divergence_rate(counts: DataFrame) -> DataFrame:
    """Add `divergence_rate` (`diverged` / `pair_count`, or 0 with no pairs) and its `severity`."""
    rate = F.expr("coalesce(try_divide(diverged, pair_count), 0D)")
    return counts.withColumns(
        {
            "divergence_rate": rate,
            "severity": severity(rate, RED_THRESHOLDS[DIVERGENCE_GAUGE]),
        }
    )


def divergence_by_versions(pairs: DataFrame) -> DataFrame:
    """Compute the divergence rate per version pair, plus a grand total row marked `*`."""
    counts = pairs.groupBy("production_version", "shadow_version").agg(
        *map(F.expr, PAIR_COUNTS)
    )
    totals = counts.selectExpr(
        "'*' AS production_version",
        "'*' AS shadow_version",
        "coalesce(sum(pair_count), 0) AS pair_count",
        "coalesce(sum(diverged), 0) AS diverged",
    )
    return with_divergence_rate(counts.unionByName(totals))


def running_divergence(pairs: DataFrame, served_requests: DataFrame) -> DataFrame:
    """Compute, at each pair, the serving instance's cumulative divergence rate since startup."""
    requests = served_requests.groupBy("request_id").agg(
        F.min("instance_id").alias("instance_id"),
        F.min("finished_at").alias("finished_at"),
    )
    sort_cols = ["finished_at", "request_id"]
    joined = pairs.select("request_id", "diverged").join(requests, "request_id")
    blocks = with_sorted_blocks(joined, ["instance_id", *sort_cols]).selectExpr(
        "*", "1 AS pairs", "int(diverged) AS differences"
    )
    return prefix_scan(
        blocks, ["instance_id"], sort_cols, sums=["pairs", "differences"]
    ).selectExpr(
        "request_id",
        "instance_id",
        "finished_at",
        "diverged",
        "running_pairs AS shadow_total_requests",
        "running_differences AS diverged_so_far",
        "running_differences / running_pairs AS shadow_divergence_rate",
    )
