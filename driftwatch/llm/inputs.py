"""Read corpus tables from a data directory and locate the default tokenizer."""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from driftwatch.sources import files
from driftwatch.sources.inputs import input_path

TOKENIZER_NAME = "byte_bpe_50k.json"

_SMALL_FILE_BYTES = 128 * 2**20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table, inferring the schema from its Parquet files."""
    return spark.read.parquet(input_path(data_dir, name))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table.

    A single small file would be processed by one task, so it is repartitioned across all cores.
    """
    docs = read_table(spark, data_dir, "documents")
    path = input_path(data_dir, "documents")
    if (
        files.is_file(spark, path)
        and files.get_file_size(spark, path) <= _SMALL_FILE_BYTES
    ):
        return docs.repartition(spark.sparkContext.defaultParallelism)
    return docs


def default_tokenizer() -> str:
    """Return the URI of the byte-level tokenizer in the local `TOKENIZER_DIR` directory."""
    return f"file://{Path(os.environ['TOKENIZER_DIR'], TOKENIZER_NAME).absolute()}"
