"""Streaming jobs that ingest inferences, deduplicate them, and track shadow divergence."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from driftwatch.config import DEFAULT_SETTINGS, Settings
from driftwatch.functions.times import period_start
from driftwatch.operators.inferences import (
    deduplicate_inferences,
    shadow_pairs,
    with_divergence_rate,
)
from driftwatch.operators.ordered import block_count
from driftwatch.schema import INFERENCE_LOG_SCHEMA
from driftwatch.session import checkpoint, estimate_key_counts
from driftwatch.sources.feature_store import INFERENCES, FeatureStore
from driftwatch.sources.history import read_matching_rows
from driftwatch.sources.inputs import stream_input
from driftwatch.sources.manifest import WriteTag
from driftwatch.sources.table import (
    KeyRangePartitioner,
    partition_by_day,
    partition_by_id_range,
)
from driftwatch.sources.workspace import Workspace
from driftwatch.streaming.batches import increment_counters, for_each_batch

JOIN_SIDE_SCHEMA = (
    "inference_id bigint, logged_at timestamp_ntz, request_id bigint, prediction int, "
    "model_version string"
)
HOURLY_DIVERGENCE_SCHEMA = (
    "hour_start timestamp_ntz, pair_count bigint, diverged bigint, divergence_rate double, "
    "severity string"
)

# Sorting this many log rows takes about 50 MB per task.
WRITES_PER_TASK = 2**17
HOT_KEY_THRESHOLD = WRITES_PER_TASK // 8

_PARTITIONING = partition_by_id_range("subject")
_DEDUP_KEY = ("subject", "request_id", "model_version")
_PARTITION_AND_KEY = (_PARTITIONING.column, *_DEDUP_KEY)


def inference_log_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Ingest each inference exactly once into the date-partitioned log and return daily counts.

    Rows that another job already imported from the same files are skipped. Rows scored and logged
    by other jobs are excluded from the counts.
    """
    workspace = Workspace(spark, output_dir)
    store = FeatureStore(workspace)
    inferences = stream_input(spark, data_dir, "inference_log", settings.stream)
    for_each_batch(
        inferences, "inference_log", workspace, settings.stream, store.append_logged
    )
    return (
        store.read(INFERENCES)
        .filter("NOT scored_here")
        .groupBy("event_date", "model_version")
        .agg(
            F.count("*").alias("row_count"),
            F.count("prediction").alias("scored_rows"),
            F.min("inference_id").alias("min_id"),
            F.max("inference_id").alias("max_id"),
            F.min("logged_at").alias("first_at"),
            F.max("logged_at").alias("last_at"),
        )
    )


class DeduplicatedInferenceLog:
    """An inference log that keeps the row with the lowest ID per request and model version.

    A late row with a lower ID records the ID it supersedes in `displaces`. A merge is therefore a
    single append, and reads only need to filter out the few superseded rows. The table is
    partitioned by ranges of `subject`: the request ID, or the inference ID if that is null.
    """

    def __init__(self, workspace: Workspace) -> None:
        schema = f"{INFERENCE_LOG_SCHEMA}, subject bigint, displaces bigint, {_PARTITIONING.column} bigint"
        # Reuse the existing partition column. Recomputing it would make Spark sort the rows again.
        partitioning = _PARTITIONING._replace(expression=_PARTITIONING.column)
        self._table = workspace.table("unique_inferences", schema, folders=partitioning)
        self._table.create()

    def read(self) -> DataFrame:
        """Return the deduplicated rows with all inference log columns."""
        log_df = self._table.read()
        superseded_ids = log_df.filter("displaces IS NOT NULL").selectExpr(
            "displaces AS inference_id"
        )
        # Skip the anti join if nothing is superseded, as Spark would still shuffle the whole log.
        if not superseded_ids.isEmpty():
            log_df = log_df.join(superseded_ids, "inference_id", "left_anti")
        return log_df.drop("subject", "displaces", _PARTITIONING.column)

    def merge(self, batch_df: DataFrame, tag: WriteTag) -> None:
        """Append rows that have a new key or a lower inference ID than the stored row.

        Deduplication and the partitioned write share a single shuffle and sort.
        """
        incoming_df = batch_df.withColumn(
            "subject", F.coalesce("request_id", "inference_id")
        )
        incoming_df = incoming_df.withColumn(
            _PARTITIONING.column, F.expr(_PARTITIONING.expression)
        )
        incoming_df, partitioner = _plan_balanced_partitions(incoming_df)
        if self._table.was_written(without=tag):
            deduped_df = self._new_or_lower(incoming_df, partitioner, tag)
        else:
            deduped_df = deduplicate_inferences(
                self._table.gathered(incoming_df, ranges=partitioner),
                _PARTITION_AND_KEY,
            )
            deduped_df = deduped_df.withColumn("displaces", F.lit(None))
        self._table.append(deduped_df, tag)

    def _new_or_lower(
        self, incoming_df: DataFrame, partitioner: KeyRangePartitioner, tag: WriteTag
    ) -> DataFrame:
        """Return the incoming rows that have a new key or supersede a stored row.

        Each key's lowest stored ID is unioned with the batch as a row of just the key and `displaces`.
        """
        lookup_keys = checkpoint(incoming_df.select("subject", _PARTITIONING.column))
        existing_df = read_matching_rows(self._table, lookup_keys, ["subject"], tag)
        min_ids = (
            existing_df.dropna(subset=["inference_id", "model_version"])
            .groupBy(*_PARTITION_AND_KEY)
            .agg(F.min("inference_id").alias("displaces"))
        )
        combined_df = incoming_df.unionByName(min_ids, allowMissingColumns=True)
        partitioned_df = self._table.gathered(combined_df, ranges=partitioner)
        candidates_df = deduplicate_inferences(
            partitioned_df, [*_PARTITION_AND_KEY, "displaces"]
        ).withColumn(
            "displaces",
            F.min("displaces").over(Window.partitionBy(*_PARTITION_AND_KEY)),
        )
        return candidates_df.filter("displaces IS NULL OR inference_id < displaces")


def _plan_balanced_partitions(df: DataFrame) -> tuple[DataFrame, KeyRangePartitioner]:
    """Return the rows to deduplicate and a partitioner that spreads them evenly across tasks.

    Hot keys are reduced to their first write up front to avoid skew.
    """
    key_hash = F.xxhash64(*_DEDUP_KEY)
    max_tasks = block_count(df.sparkSession)
    total_rows, top_key_counts = estimate_key_counts(df, key_hash, max_tasks)
    if hot_keys := [
        value for value, count in top_key_counts.items() if count >= HOT_KEY_THRESHOLD
    ]:
        first_writes = deduplicate_inferences(
            df.filter(key_hash.isin(hot_keys)), ["model_version"]
        )
        df = df.filter(~key_hash.isin(hot_keys)).unionByName(first_writes)
    return df, KeyRangePartitioner(
        _DEDUP_KEY, min(total_rows // WRITES_PER_TASK + 1, max_tasks)
    )


def dedup_inference_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Deduplicate inferences by request and model version, however late retried writes arrive."""
    workspace = Workspace(spark, output_dir)
    deduped_log = DeduplicatedInferenceLog(workspace)
    inferences = stream_input(spark, data_dir, "inference_log", settings.stream)
    for_each_batch(
        inferences, "unique_inferences", workspace, settings.stream, deduped_log.merge
    )
    return deduped_log.read().select(
        "inference_id",
        "logged_at",
        "request_id",
        "model_version",
        "prediction",
        "prediction_proba",
    )


def shadow_divergence_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Pair incoming production and shadow inferences and maintain the hourly divergence rate.

    Late data can change a pair or move it to another hour. Each request affected by a batch is
    therefore paired twice: once to retract its previous result and once to add its current one.
    """
    workspace = Workspace(spark, output_dir)
    join_state = workspace.table(
        "shadow_sides", JOIN_SIDE_SCHEMA, folders=partition_by_id_range("request_id")
    ).create()
    hourly_table = workspace.table(
        "shadow_divergence",
        HOURLY_DIVERGENCE_SCHEMA,
        key=["hour_start"],
        folders=partition_by_day("hour_start"),
    ).create()

    def write_batch(batch_df: DataFrame, tag: WriteTag) -> None:
        incoming_df = join_state.append(join_state.gathered(batch_df), tag)
        signed_df = incoming_df.selectExpr("*", "1 AS sign")
        if join_state.was_written(without=tag):
            existing_df = read_matching_rows(
                join_state, incoming_df, ["request_id"], tag
            )
            signed_df = signed_df.unionByName(
                existing_df.selectExpr("*", "explode(array(-1, 1)) AS sign")
            )
        increments = (
            shadow_pairs(signed_df, ["sign"])
            .groupBy(period_start("logged_at", 3600).alias("hour_start"))
            .agg(
                F.expr("sum(sign) AS pair_count"),
                F.expr("sum(sign * int(diverged)) AS diverged"),
            )
        )
        increment_counters(
            hourly_table,
            increments,
            ["pair_count", "diverged"],
            tag,
            with_divergence_rate,
        )

    inferences = stream_input(spark, data_dir, "inference_log", settings.stream)
    valid_df = inferences.filter("request_id IS NOT NULL AND prediction IS NOT NULL")
    projected_df = valid_df.select(*join_state.schema.names)
    for_each_batch(
        projected_df, "shadow_divergence", workspace, settings.stream, write_batch
    )
    return hourly_table.read().filter("pair_count > 0")
