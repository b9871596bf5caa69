"""Utilities for Spark sessions, shared storage, and safely moving data to and from the driver."""

import sys
import tempfile
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

import pyarrow as pa
from pyspark import cloudpickle, inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"
SAMPLE_ROWS_PER_PARTITION = 100
SAMPLE_ONE_IN = 1_000

_STATIC_CONF_ERRORS = ("CANNOT_MODIFY_CONFIG", "CANNOT_MODIFY_STATIC_CONFIG")


class SizeLimitExceededError(RuntimeError):
    """Raised when data that must fit in one process, such as a model, exceeds its size limit."""


def create_local_session(
    cores: int | str = "*", conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Create a local-mode session. On a cluster, pass the `spark-submit` session to the jobs."""
    options = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "UTC",
        "spark.driver.memory": "8g",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        # Reduce per-query overhead, which dominates in local mode.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "2000",
        **(conf or {}),
    }
    builder = SparkSession.builder.master(f"local[{cores}]").appName("driftwatch")
    return builder.config(map=options).getOrCreate()


def clone_session(spark: SparkSession, overrides: Mapping[str, Any]) -> SparkSession:
    """Clone the session with config overrides that do not affect jobs on the original."""
    session = spark.newSession()
    for key, value in spark.conf.getAll.items() - session.conf.getAll.items():
        try:
            session.conf.set(key, value)
        except AnalysisException as error:
            # Static configs belong to the SparkContext, which both sessions share.
            if error.getCondition() not in _STATIC_CONF_ERRORS:
                raise
    for key, value in overrides.items():
        session.conf.set(key, value)
    return session


def with_session_conf(df: DataFrame, overrides: Mapping[str, Any]) -> DataFrame:
    """Rebind the DataFrame to a cloned session so config overrides apply only to its query."""
    session = clone_session(df.sparkSession, overrides)
    dataset_class = getattr(session._jvm, "org.apache.spark.sql.classic.Dataset")
    return DataFrame(
        dataset_class.ofRows(session._jsparkSession, df._jdf.logicalPlan()), session
    )


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, using it for checkpoints if none is set.

    Only local-mode sessions fall back to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    shared_dir = spark.conf.get(CHECKPOINT_DIR_CONF, None) or checkpoint_dir
    if shared_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_CONF} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="driftwatch-")
    if checkpoint_dir is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to the shared directory so it survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def cleanup_shuffles(df: DataFrame) -> None:
    """Release the DataFrame's shuffle files. Call only after all dependent results are written."""
    df._jdf.queryExecution().toRdd().cleanShuffleDependencies(True)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count, with the default parallelism as a lower bound."""
    configured = spark.conf.get("spark.sql.shuffle.partitions")
    parallelism = spark.sparkContext.defaultParallelism
    return max(int(configured), parallelism) if configured.isdigit() else parallelism


def sample_for_partitioning(
    df: DataFrame, num_partitions: int
) -> tuple[DataFrame, int]:
    """Return a random sample for planning `num_partitions` partitions, and its approximate size.

    Sketching the full table would require one process to merge a large summary from every input
    partition. The sample only affects partition assignment, never query results.
    """
    row_count = df.count()
    sample_size = min(row_count, SAMPLE_ROWS_PER_PARTITION * num_partitions)
    return (
        df.sample(sample_size / row_count, seed=0) if sample_size < row_count else df
    ), sample_size


def estimate_key_counts(
    df: DataFrame, key: Column, limit: int
) -> tuple[int, dict[Any, int]]:
    """Estimate the total row count and the counts of the `limit` most frequent keys.

    Both are computed in one pass, for inputs that need a scan to count. The key must not be null.
    """
    sample_df = df.sample(1 / SAMPLE_ONE_IN, seed=0).select(key.alias("key"))
    top_counts = (
        sample_df.rollup("key").count().orderBy(F.desc("count")).take(limit + 1)
    )
    counts = {value: count * SAMPLE_ONE_IN for value, count in top_counts}
    total = counts.pop(None, 0)
    return total, counts


def collect_bounded(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a small result to the driver, raising an error if it exceeds `limit` rows."""
    rows = df.take(limit + 1)
    if len(rows) > limit:
        raise SizeLimitExceededError(f"more than {limit:,} {description}")
    return rows


def create_dataframe(
    spark: SparkSession, rows: Iterable[Mapping[str, Any]], ddl: str
) -> DataFrame:
    """Create a small DataFrame from records and a DDL schema. Missing fields are null."""
    schema = StructType.fromDDL(ddl)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def register_module_by_value(module_name: str) -> None:
    """Register a module to be pickled by value so executors don't need it installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
