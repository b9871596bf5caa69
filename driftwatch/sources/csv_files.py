"""Reader for a directory of CSV files with a common header, such as a published dataset."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CORRUPT_RECORD_COLUMN = "unreadable_line"


def read_csv_files(spark: SparkSession, path: str) -> DataFrame:
    """Read all fields as strings, adding a unique `record_id` and a per-file `batch_id`.

    Lines with too few or too many fields are also kept verbatim in `unreadable_line`. A header
    mismatch fails the read so that fields are never mapped to the wrong columns.
    """
    options = {"header": True, "enforceSchema": False, "escape": '"'}
    schema = spark.read.csv(path, **options).schema.add(CORRUPT_RECORD_COLUMN, "string")
    df = spark.read.csv(
        path, schema, columnNameOfCorruptRecord=CORRUPT_RECORD_COLUMN, **options
    )
    # Row order is deterministic directly after the scan, so IDs are stable across task retries.
    return df.select(
        F.monotonically_increasing_id().alias("record_id"),
        F.xxhash64("_metadata.file_name").alias("batch_id"),
        "*",
    )
