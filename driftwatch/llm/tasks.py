"""Helpers for running NumPy and Arrow code in Spark tasks with bounded memory."""

import itertools
import math
import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from driftwatch.llm.arrays import lengths_to_offsets, run_bounds
from driftwatch.llm.text import iter_text_chunks, row_sizes
from driftwatch.session import cleanup_shuffles, get_shuffle_partitions

Batches = Iterator[pa.RecordBatch]

# Texts are processed in chunks small enough for their arrays to fit in the CPU cache.
CHUNK_BYTES = 2**18

_MIN_CELLS_PER_STRIPE = 2**14
_MAX_SHARDS_PER_TASK = 32


def sanitized_text() -> Column:
    """Return the `text` column with nulls as empty strings and invalid UTF-8 replaced by U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit("")))


def arrow_schema(layout: str) -> pa.Schema:
    """Convert a DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(layout))


def release_memory() -> None:
    """Release memory freed by Arrow and NumPy to the operating system.

    Spark keeps more Python workers alive than it has running tasks, and each would retain its peak memory.
    """
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def map_batches(
    rows: DataFrame, func: Callable[[Batches], Batches], layout: str
) -> DataFrame:
    """Apply `func` to each partition's batches, then release unused worker memory."""

    def apply_and_release(batches: Batches) -> Batches:
        yield from func(batches)
        release_memory()

    return rows.mapInArrow(apply_and_release, layout)


def with_text_columns(
    docs: DataFrame,
    layout: str,
    func: Callable[[pa.Array], Sequence],
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Add the columns computed by applying `func` to each chunk of texts, without a shuffle."""
    schema = arrow_schema(layout)

    def compute_columns(texts: pa.Array) -> pa.Array:
        results = [
            pa.record_batch(list(func(chunk)), schema)
            for chunk in iter_text_chunks(texts, chunk_bytes)
        ]
        return pa.concat_batches(results).to_struct_array()

    @F.arrow_udf(StructType.fromDDL(layout))
    def text_columns(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(compute_columns, batches)
        release_memory()

    columns = text_columns(sanitized_text())
    return docs.withColumns({name: columns[name] for name in schema.names})


def rebatch_by_text_bytes(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Batches:
    """Regroup rows into batches of about `target_bytes` of text, regardless of input batching."""

    def assign_batch_ids() -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
        bytes_seen = 0
        for batch in batches:
            offsets = bytes_seen + lengths_to_offsets(row_sizes(batch["text"]))
            bytes_seen = offsets[-1]
            yield batch, offsets[:-1] // target_bytes

    return (
        pa.concat_batches(list(group))
        for _, group in _group_consecutive_batches(assign_batch_ids())
    )


def group_batches_by_column(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[tuple[int, Batches]]:
    """Yield each distinct value of a sorted integer column with an iterator over its batches."""
    return _group_consecutive_batches(
        (batch, batch[column].to_numpy()) for batch in batches
    )


def repartition_by_shard(rows: DataFrame, shard: str, num_shards: int) -> DataFrame:
    """Assign zero-based shards to partitions round-robin, avoiding the skew of hash partitioning."""
    num_partitions = min(
        num_shards,
        max(
            get_shuffle_partitions(rows.sparkSession),
            num_shards // _MAX_SHARDS_PER_TASK,
        ),
    )
    return rows.repartitionById(
        num_partitions, (F.col(shard) % num_partitions).cast("int")
    )


def map_shards(
    rows: DataFrame,
    sort_columns: Sequence[str],
    func: Callable[[int, Batches], Batches],
    layout: str,
) -> DataFrame:
    """Stream each shard of pre-partitioned rows through `func`. The first sort column is the shard ID."""
    schema = arrow_schema(layout)
    shard_column = sort_columns[0]

    def process_partition(batches: Batches) -> Batches:
        for shard, shard_batches in group_batches_by_column(batches, shard_column):
            yield from (
                result.cast(schema)
                for result in func(shard, shard_batches)
                if result.num_rows
            )

    return map_batches(
        rows.sortWithinPartitions(*sort_columns), process_partition, layout
    )


def total_of(
    rows: DataFrame, partial_agg: Callable[[Batches], np.ndarray], *shape: int
) -> np.ndarray:
    """Sum the arrays of the given shape that `partial_agg` computes for each partition.

    Executors sum them stripe by stripe, so the driver collects one array regardless of task count.
    """
    total = np.zeros(math.prod(shape))
    num_stripes = min(
        get_shuffle_partitions(rows.sparkSession),
        math.ceil(total.size / _MIN_CELLS_PER_STRIPE),
    )
    schema = "stripe long, cells binary"

    def compute_partial_stripes(batches: Batches) -> Batches:
        if (first_batch := next(batches, None)) is not None:
            cells = partial_agg(itertools.chain([first_batch], batches)).ravel()
            for stripe in range(num_stripes):
                stripe_cells = cells[stripe::num_stripes].astype(np.float64)
                yield pa.record_batch(
                    {"stripe": [stripe], "cells": [stripe_cells.tobytes()]}
                )

    def sum_stripe(stripe: int, batches: Batches) -> Batches:
        cells = sum(
            np.frombuffer(payload.as_py())
            for batch in batches
            for payload in batch["cells"]
        )
        yield pa.record_batch({"stripe": [stripe], "cells": [cells.tobytes()]})

    partial_sums = repartition_by_shard(
        rows.mapInArrow(compute_partial_stripes, schema), "stripe", num_stripes
    )
    stripe_sums = map_shards(partial_sums, ["stripe"], sum_stripe, schema)
    for row in stripe_sums.collect():
        total[row.stripe :: num_stripes] = np.frombuffer(row.cells)
    cleanup_shuffles(stripe_sums)
    return total.reshape(shape)


def broadcast(spark: SparkSession, model: Any) -> Broadcast:
    """Broadcast a model of bounded size to the executors, along with its class definition."""
    return spark.sparkContext.broadcast(_CloudpickleWrapper(model))


class _CloudpickleWrapper:
    def __init__(self, value: Any) -> None:
        self.value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self.value),)


def _group_consecutive_batches(
    keyed_batches: Iterable[tuple[pa.RecordBatch, np.ndarray]],
) -> Iterator[tuple[int, Batches]]:
    runs = (
        (int(keys[start]), batch[start:end])
        for batch, keys in keyed_batches
        for start, end in itertools.pairwise(run_bounds(keys))
    )
    for key, group in itertools.groupby(runs, key=lambda run: run[0]):
        yield key, (batch for _, batch in group)
