"""Streaming jobs that maintain the dashboard's one-minute sliding window metrics."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwatch.config import DEFAULT_SETTINGS, Settings, StreamSettings
from driftwatch.operators.telemetry import (
    BUCKETS,
    WINDOW_SECONDS,
    bucket_counts,
    bucket_p95,
    aggregate_sliding_windows,
)
from driftwatch.sources.inputs import stream_input
from driftwatch.sources.manifest import WriteTag
from driftwatch.sources.table import Table, partition_by_day
from driftwatch.sources.workspace import Workspace
from driftwatch.streaming.batches import (
    increment_counters,
    for_each_batch,
    deduplicate_requests,
)

RATE_SCHEMA = (
    "window_end timestamp_ntz, endpoint string, status_code int, request_count bigint, "
    "per_second double"
)
LATENCY_SCHEMA = (
    "window_end timestamp_ntz, endpoint string, request_count bigint, p95_seconds double, "
    + ", ".join(f"{name} bigint" for name in BUCKETS)
)


def request_rate_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Track request rates by endpoint and status over one-minute windows sliding every 15 seconds."""
    workspace = Workspace(spark, output_dir)
    key_columns = ["window_end", "endpoint", "status_code"]
    requests = stream_input(spark, data_dir, "served_requests", settings.stream)
    return _update_window_counters(
        requests.select("request_id", "finished_at", "endpoint", "status_code"),
        "request_rates",
        workspace,
        settings.stream,
        workspace.table(
            "request_rates",
            RATE_SCHEMA,
            key=key_columns,
            folders=partition_by_day("window_end"),
        ),
        lambda totals: totals.withColumn(
            "per_second", F.col("request_count") / WINDOW_SECONDS
        ),
    )


def latency_p95_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Track p95 latency by endpoint over one-minute windows, estimated from histogram buckets."""
    workspace = Workspace(spark, output_dir)
    key_columns = ["window_end", "endpoint"]
    requests = stream_input(spark, data_dir, "served_requests", settings.stream)
    timed_requests = requests.filter("latency_seconds IS NOT NULL")
    return _update_window_counters(
        timed_requests.select(
            "request_id", "finished_at", "endpoint", "latency_seconds"
        ),
        "latencies",
        workspace,
        settings.stream,
        workspace.table(
            "latencies",
            LATENCY_SCHEMA,
            key=key_columns,
            folders=partition_by_day("window_end"),
        ),
        lambda totals: totals.withColumn("p95_seconds", bucket_p95("request_count")),
        bucket_counts(),
    ).drop(*BUCKETS)


def _update_window_counters(
    requests: DataFrame,
    stream_name: str,
    workspace: Workspace,
    settings: StreamSettings,
    window_table: Table,
    derive_metrics: Callable[[DataFrame], DataFrame],
    extra_counters: Sequence[Column] = (),
) -> DataFrame:
    """Deduplicate requests across batches and increment the counters of each window they fall in."""
    schema = ", ".join(f"{column} {dtype}" for column, dtype in requests.dtypes)
    seen_table = workspace.table(
        f"{stream_name}_seen", schema, folders=partition_by_day("finished_at")
    )
    counters = [F.count("*").alias("request_count"), *extra_counters]

    def write_batch(batch_df: DataFrame, tag: WriteTag) -> None:
        new_requests = seen_table.append(
            seen_table.gathered(deduplicate_requests(batch_df, tag, seen_table)), tag
        )
        increments = aggregate_sliding_windows(
            new_requests, "finished_at", window_table.key[1:], counters
        )
        increment_counters(
            window_table,
            increments,
            increments.columns[len(window_table.key) :],
            tag,
            derive_metrics,
        )

    window_table.create()
    for_each_batch(requests, stream_name, workspace, settings, write_batch)
    return window_table.read()
