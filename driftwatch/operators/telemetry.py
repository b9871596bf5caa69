"""Compute traffic, latency and prediction metrics from one telemetry record per served request."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from driftwatch.functions.labels import income_label
from driftwatch.functions.times import to_event_date

# Inclusive upper bounds of the latency buckets, in seconds. An extra final bucket is unbounded.
LATENCY_BOUNDS = (0.005, 0.01, 0.025, 0.05, 0.1, 0.25, 0.5, 1.0, 2.5)
BUCKETS = tuple(f"within_{round(bound * 1000)}ms" for bound in LATENCY_BOUNDS)

# Rates use a one-minute window that slides every 15 seconds.
WINDOW_SECONDS, STEP_SECONDS = 60, 15

_PERCENTILE_ACCURACY = 1000


def deduplicate_requests(requests: DataFrame, *columns: str) -> DataFrame:
    """Select `columns` once per request. Redeliveries are identical and deduplicate map-side."""
    # Serving streams and other servers assign request IDs independently, so include `instance_id`.
    return requests.select("request_id", "instance_id", *columns).distinct()


def count_requests(requests: DataFrame) -> DataFrame:
    """Count requests per endpoint and status, per endpoint, and in total (0 for empty input)."""
    counts = (
        deduplicate_requests(requests, "endpoint", "status_code")
        .groupBy("endpoint", "status_code")
        .count()
    )
    endpoint_counts = counts.groupBy("endpoint").agg(F.sum("count").alias("count"))
    return (
        counts.selectExpr("'status' AS level_name", "endpoint", "status_code", "count")
        .union(endpoint_counts.selectExpr("'endpoint'", "endpoint", "NULL", "count"))
        .union(counts.selectExpr("'total'", "NULL", "NULL", "coalesce(sum(count), 0)"))
        .withColumnRenamed("count", "request_count")
    )


def daily_predictions(requests: DataFrame) -> DataFrame:
    """Return the request count, daily share and running count per day and predicted class."""
    predictions = deduplicate_requests(
        requests.filter("prediction IS NOT NULL"), "finished_at", "prediction"
    )
    class_counts = predictions.groupBy(
        to_event_date("finished_at"), "prediction"
    ).count()
    daily_total = F.sum("count").over(Window.partitionBy("event_date"))
    running_count = F.sum("count").over(
        Window.partitionBy("prediction").orderBy("event_date")
    )
    return class_counts.select(
        "event_date",
        "prediction",
        income_label(F.col("prediction")).alias("income_label"),
        F.col("count").alias("request_count"),
        (F.col("count") / daily_total).alias("day_share"),
        running_count.alias("running_count"),
    )


def bucket_counts() -> list[Column]:
    """Build aggregates for the cumulative latency buckets. Counts are additive across groups."""
    return [
        F.expr(f"count_if(latency_seconds <= {bound}D) AS {name}")
        for bound, name in zip(LATENCY_BOUNDS, BUCKETS)
    ]


def bucket_p95(total_col: str) -> Column:
    """Estimate p95 latency by interpolating in the first bucket that reaches 95% of `total_col`."""
    buckets = zip(pairwise((0, *LATENCY_BOUNDS)), pairwise((0, *BUCKETS)))
    cases = " ".join(
        f"""WHEN 20 * {count} >= 19 * {total_col} THEN
            {low}D + ({high}D - {low}D) * (19 * {total_col} / 20 - {prev_count}) / ({count} - {prev_count})"""
        for (low, high), (prev_count, count) in buckets
    )
    return F.expr(
        f"CASE WHEN {total_col} = 0 THEN NULL {cases} ELSE {LATENCY_BOUNDS[-1]}D END"
    )


def cumulative_histogram(requests: DataFrame) -> DataFrame:
    """Build a cumulative latency histogram per endpoint, with its request count and latency sum."""
    latencies = deduplicate_requests(
        requests.filter("latency_seconds IS NOT NULL"), "endpoint", "latency_seconds"
    )
    wide_histogram = latencies.groupBy("endpoint").agg(
        *bucket_counts(),
        F.count("*").alias("total_count"),
        F.sum("latency_seconds").alias("total_seconds"),
    )
    stack_rows = [f"'{bound}', {name}" for bound, name in zip(LATENCY_BOUNDS, BUCKETS)]
    stack_rows.append("'+Inf', total_count")
    unpivot_expr = f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (upper_bound, bucket_count)"
    return wide_histogram.selectExpr(
        "endpoint", unpivot_expr, "total_count", "total_seconds"
    )


def daily_percentiles(requests: DataFrame) -> DataFrame:
    """Estimate daily latency percentiles per endpoint with a mergeable sketch (0.1% rank error)."""
    latencies = deduplicate_requests(
        requests.filter("latency_seconds IS NOT NULL"),
        "finished_at",
        "endpoint",
        "latency_seconds",
    )
    estimates = F.percentile_approx(
        "latency_seconds", [0.5, 0.95, 0.99], _PERCENTILE_ACCURACY
    )
    return latencies.groupBy(to_event_date("finished_at"), "endpoint").agg(
        F.count("*").alias("request_count"),
        *(
            estimates[i].alias(f"p{percentile}_seconds")
            for i, percentile in enumerate((50, 95, 99))
        ),
        F.max("latency_seconds").alias("max_seconds"),
    )


def aggregate_sliding_windows(
    df: DataFrame,
    time_col: str,
    group_cols: Sequence[str],
    aggregates: Sequence[Column],
    window_seconds: int = WINDOW_SECONDS,
    slide_seconds: int = STEP_SECONDS,
) -> DataFrame:
    """Aggregate by `window_end` and group. Windows are start-inclusive and end-exclusive."""
    window = F.window(time_col, f"{window_seconds} seconds", f"{slide_seconds} seconds")
    aggregated = df.groupBy(window, *group_cols).agg(*aggregates)
    return aggregated.selectExpr("window.end AS window_end", "* EXCEPT (window)")
