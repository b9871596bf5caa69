"""Readers for the input tables, each a Parquet file or directory named `<name>.parquet`.

A data directory may also be the output directory of other jobs. Batch reads then return the version
those jobs wrote, so a promoted model or a new baseline takes effect on the next run.
Telemetry from the serving streams is unioned with telemetry from other servers.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwatch.config import StreamSettings
from driftwatch.schema import INPUT_SCHEMAS
from driftwatch.sources import files
from driftwatch.sources.workspace import WORKSPACE_TABLES, Workspace

log = logging.getLogger(__name__)


def input_path(data_dir: str, name: str) -> str:
    """Return the path of an input table."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, which avoids schema inference."""
    if (workspace_df := _read_workspace_table(spark, data_dir, name)) is not None:
        return workspace_df
    return read_given(spark, data_dir, name)


def input_exists(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether the data directory contains input files for the table."""
    return files.exists(spark, input_path(data_dir, name))


def read_given(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table's original input files, ignoring any version written by jobs."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(input_path(data_dir, name))


def read_inputs(
    spark: SparkSession, data_dir: str, *names: str
) -> dict[str, DataFrame]:
    """Read several tables into a dict keyed by name, in the order given."""
    return {name: read_input(spark, data_dir, name) for name in names}


def read_as_stored(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with the actual schema of its files, for jobs that validate it."""
    if (workspace_df := _read_workspace_table(spark, data_dir, name)) is not None:
        return workspace_df
    path = input_path(data_dir, name)
    if not files.exists(spark, path):
        raise FileNotFoundError(f"there is no table {name} at {path}")
    return spark.read.parquet(path)


def stream_files(
    spark: SparkSession,
    path: str,
    schema: str,
    settings: StreamSettings,
    file_format: str = "parquet",
) -> DataFrame:
    """Read the files at `path` as a stream with the given schema."""
    if files.is_file(spark, path):
        # Spark's file source needs a directory or a glob, so express a single file as a glob.
        parent_dir, _, name = path.rpartition("/")
        path = f"{parent_dir}/{{{name}}}"
    reader = spark.readStream.format(file_format).schema(schema)
    return reader.option("maxFilesPerTrigger", settings.max_files_per_batch).load(path)


def stream_input(
    spark: SparkSession, data_dir: str, name: str, settings: StreamSettings
) -> DataFrame:
    """Read an input table as a stream that picks up new files."""
    return stream_files(
        spark, input_path(data_dir, name), INPUT_SCHEMAS[name], settings
    )


def get_input_fingerprint(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return a hash of the table's file paths, sizes and modification times, to detect changes."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    fingerprint_df = reader.load(input_path(data_dir, name)).agg(
        F.count("*"), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    )
    return "{}:{}".format(*fingerprint_df.first())


def _read_workspace_table(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame | None:
    if name not in WORKSPACE_TABLES:
        return None
    table = Workspace(spark, data_dir).own(name)
    if (
        not table.exists()
        or not table.was_written()
        and input_exists(spark, data_dir, name)
    ):
        return None
    log.info("Reading %s from %s", name, table.path)
    if name == "served_requests" and input_exists(spark, data_dir, name):
        return read_given(spark, data_dir, name).unionByName(table.read())
    return table.read()
