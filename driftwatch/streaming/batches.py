"""Shared streaming helpers for running micro-batches and merging them with earlier results.

Late data is always processed, so state cannot be evicted by a watermark. State that grows with
traffic is therefore kept in tables rather than in Spark's state store. Every write is tagged with
its micro-batch, so replays after a restart are idempotent, and a stream that has lost its
checkpoint fails instead of mistaking new batches for committed ones.
"""

from collections.abc import Callable, Sequence
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from driftwatch.config import StreamSettings
from driftwatch.session import checkpoint, clone_session
from driftwatch.sources import files
from driftwatch.sources.history import read_matching_rows, unseen_rows
from driftwatch.sources.manifest import WriteTag
from driftwatch.sources.table import Table
from driftwatch.sources.workspace import Workspace

SMALL_STATE_PARTITIONS = 8


def for_each_batch(
    rows: DataFrame,
    name: str,
    workspace: Workspace,
    settings: StreamSettings,
    process_batch: Callable[[DataFrame, WriteTag], object],
) -> None:
    """Call `process_batch` with each micro-batch of a stream and its write tag.

    The query resumes from its checkpoint and runs until caught up or, with an interval, stopped.
    """

    @cache
    def get_query_id() -> str:
        return files.read_json(
            workspace.spark, f"{_checkpoint(workspace, name)}/metadata"
        )["id"]

    def process_with_tag(batch_df: DataFrame, batch_id: int) -> None:
        process_batch(batch_df, WriteTag(name, get_query_id(), batch_id))

    _run_streaming_query(
        rows.writeStream.foreachBatch(process_with_tag),
        _checkpoint(workspace, name),
        settings,
    )


def small_state_session(spark: SparkSession) -> SparkSession:
    """Clone the session with few shuffle partitions, for low-cardinality streaming aggregations.

    Spark commits a state store for every shuffle partition in every batch, even an empty one.
    """
    return clone_session(
        spark, {"spark.sql.shuffle.partitions": SMALL_STATE_PARTITIONS}
    )


def upsert_stream_aggregates(
    aggregated_df: DataFrame,
    name: str,
    workspace: Workspace,
    settings: StreamSettings,
    table: Table,
) -> None:
    """Upsert the updated rows of a small streaming aggregation. A replay rewrites the same values."""
    writer = aggregated_df.writeStream.outputMode("update")
    writer = writer.foreachBatch(lambda rows, _: table.append(rows))
    _run_streaming_query(writer, _checkpoint(workspace, name), settings)


def deduplicate_requests(
    batch_df: DataFrame, tag: WriteTag, *tables: Table
) -> DataFrame:
    """Deduplicate requests within the batch and against the given tables.

    A redelivery is identical to its original, so only the batch's date partitions are scanned.
    """
    return unseen_rows(batch_df.distinct(), ["request_id"], tag, *tables)


def increment_counters(
    table: Table,
    increments_df: DataFrame,
    counter_columns: Sequence[str],
    tag: WriteTag,
    add_derived_columns: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Add a batch's counters to the stored totals for the same keys and return the rows written.

    `increments_df` has one row per group, identified by its non-counter columns.
    `add_derived_columns` computes the table's remaining columns.
    """
    if not table.was_written(without=tag):
        return table.append(table.gathered(add_derived_columns(increments_df)), tag)
    increments_df = checkpoint(increments_df)
    existing_df = read_matching_rows(table, increments_df, table.key, tag)
    totals_df = (
        increments_df.unionByName(existing_df.select(*increments_df.columns))
        .groupBy(
            *(name for name in increments_df.columns if name not in counter_columns)
        )
        .agg(*(F.sum(name).alias(name) for name in counter_columns))
    )
    return table.append(table.gathered(add_derived_columns(totals_df)), tag)


def _checkpoint(workspace: Workspace, name: str) -> str:
    return workspace.location(f"streams/{name}")


def _run_streaming_query(
    writer: DataStreamWriter, checkpoint_dir: str, settings: StreamSettings
) -> None:
    if settings.interval_seconds is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{settings.interval_seconds} seconds")
    query = writer.option("checkpointLocation", checkpoint_dir).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
