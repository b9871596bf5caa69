"""Build the operations dashboard as rows of panel, series, reading and severity."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftwatch.functions.labels import format_version
from driftwatch.functions.times import timestamp_literal
from driftwatch.operators.scrapes import latest_gauge_readings
from driftwatch.operators.stages import contenders
from driftwatch.operators.telemetry import (
    WINDOW_SECONDS,
    bucket_counts,
    bucket_p95,
    deduplicate_requests,
)

GAUGE_LOOKBACK = timedelta(hours=1)


def traffic_panels(served_df: DataFrame, now: datetime) -> DataFrame:
    """Compute the request rate and p95 latency over the last minute."""
    window_start = now - timedelta(seconds=WINDOW_SECONDS)
    finished_at = F.col("finished_at")
    recent_df = served_df.filter(
        (finished_at >= timestamp_literal(window_start))
        & (finished_at < timestamp_literal(now))
    )
    counts_df = (
        deduplicate_requests(recent_df, "endpoint", "status_code", "latency_seconds")
        .rollup("endpoint", "status_code")
        .agg(
            F.count("*").alias("count"),
            F.count("latency_seconds").alias("timed"),
            *bucket_counts()
        )
        .filter("endpoint IS NOT NULL")
    )
    is_rate = F.col("status_code").isNotNull()
    reading = F.when(is_rate, F.col("count") / WINDOW_SECONDS).otherwise(
        bucket_p95("timed")
    )
    return counts_df.select(
        F.when(is_rate, "request_rate").otherwise("latency_p95").alias("panel"),
        F.concat_ws(" ", "endpoint", "status_code").alias("series"),
        reading.alias("reading"),
    ).filter("reading IS NOT NULL")


def total_panels(served_df: DataFrame, now: datetime) -> DataFrame:
    """Count the requests finished before `now`, in total and per predicted class."""
    requests_df = deduplicate_requests(
        served_df.filter(F.col("finished_at") < timestamp_literal(now)), "prediction"
    )
    stack_expr = """stack(2, 'prediction_distribution', string(prediction), 'total_requests', 'total')
        AS (panel, series)"""
    return (
        requests_df.groupBy("prediction")
        .count()
        .selectExpr(stack_expr, "count")
        .filter("series IS NOT NULL")
        .groupBy("panel", "series")
        .agg(F.sum("count").cast("double").alias("reading"))
    )


def gauge_panels(samples_df: DataFrame, now: datetime) -> DataFrame:
    """Return each server's latest drift score and divergence rate within the last hour."""
    scraped_at = F.col("scraped_at")
    recent_df = samples_df.filter(
        (scraped_at >= timestamp_literal(now - GAUGE_LOOKBACK))
        & (scraped_at < timestamp_literal(now))
    )
    return latest_gauge_readings(recent_df).selectExpr(
        "metric AS panel", "scrape_target AS series", "reading", "severity"
    )


def version_panel(events_df: DataFrame, model_name: str) -> DataFrame:
    """Return a panel row with the model's champion version, or `none`."""
    return contenders(events_df.filter(F.col("model_name") == model_name)).agg(
        F.lit("model_version").alias("panel"),
        format_version(F.max("production_version")).alias("series"),
        F.lit(1.0).alias("reading"),
    )
