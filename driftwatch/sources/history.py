"""Look up a batch's keys in a table's history, at a cost independent of the history's size."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftwatch.operators.lookup import Lookup, estimate_size_in_bytes
from driftwatch.session import checkpoint, collect_bounded
from driftwatch.sources.manifest import WriteTag
from driftwatch.sources.table import Table

MAX_PARTITIONS = 100_000

_MAX_RANGES = 64


def read_matching_rows(
    table: Table, batch_df: DataFrame, key_columns: Sequence[str], tag: WriteTag | str
) -> DataFrame:
    """Return rows written before `tag` whose key appears in the batch. The batch is read twice.

    The scan is pruned to the batch's partitions, where Parquet statistics skip data outside the
    batch's range of the first key column. A late row therefore only adds its own partition to the
    scan. Stored rows are not shuffled unless the batch has too many keys to broadcast.
    """
    keys_df = batch_df.select(*key_columns)
    first_key = F.col(key_columns[0])
    key_type = table.schema[key_columns[0]].dataType
    # Cast the bounds to strings so timestamps round-trip through Python without time zone conversion.
    partition_stats_df = batch_df.groupBy(table.part_of_row().alias("part")).agg(
        F.min(first_key).cast("string").alias("low"),
        F.max(first_key).cast("string").alias("high"),
        estimate_size_in_bytes(keys_df).alias("size"),
    )
    partition_stats = collect_bounded(
        partition_stats_df, MAX_PARTITIONS, "partitions in a batch"
    )
    stored_df = table.read(without=tag, parts={row.part for row in partition_stats})
    if len(partition_stats) <= _MAX_RANGES:
        range_filters = (
            first_key.between(F.lit(r.low).cast(key_type), F.lit(r.high).cast(key_type))
            for r in partition_stats
        )
        stored_df = stored_df.filter(reduce(or_, range_filters, F.lit(False)))
    lookup = Lookup(keys_df, sum(row.size for row in partition_stats))
    if not lookup.is_small:
        lookup = Lookup.of(keys_df.distinct())
    return lookup.join(stored_df, key_columns, "left_semi", F.struct("*"))


def unseen_rows(
    batch_df: DataFrame, key_columns: Sequence[str], tag: WriteTag | str, *tables: Table
) -> DataFrame:
    """Return the batch rows whose key was not in any of the tables before the write `tag`."""
    populated_tables = [table for table in tables if table.was_written(without=tag)]
    if not populated_tables:
        return batch_df
    batch_df = checkpoint(batch_df)
    existing_keys = (
        read_matching_rows(table, batch_df, key_columns, tag).select(*key_columns)
        for table in populated_tables
    )
    return batch_df.join(
        reduce(DataFrame.union, existing_keys), list(key_columns), "left_anti"
    )
