"""Corpus-wide aggregations and lookups on words or windows, without exploding them into rows.

Documents are stored once as compressed *blocks* of bounded size. Each block pre-aggregates its keys
and sends one *message* to each *shard* of the key space: a row whose binary columns hold the
entries for that shard. Shards reply with messages, which are joined back to their blocks. Even a
hot key that makes up a third of the corpus thus costs only one entry per block, and Spark shuffles
packed arrays.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from driftwatch.llm.arrays import run_bounds
from driftwatch.llm.tasks import (
    Batches,
    arrow_schema,
    rebatch_by_text_bytes,
    group_batches_by_column,
    repartition_by_shard,
    map_batches,
    map_shards,
    release_memory,
    total_of,
)
from driftwatch.llm.text import from_flat_bytes, to_flat_bytes
from driftwatch.session import checkpoint, get_shuffle_partitions

READ_AT_ONCE_BYTES = 8 * 2**20

_MIN_SHARD_ENTRIES = 2**12

# A block is compressed once but written to disk twice: to the checkpoint and in the reply shuffle.
_ZSTD_LEVEL = 5


@dataclass(frozen=True)
class TaskSizes:
    """Per-task size limits. Higher limits give fewer, larger messages but the same results."""

    block_bytes: int = 4 * 2**20
    shard_entries: int = 2**20

    def shards(self, spark: SparkSession, entries: int) -> int:
        """Return the shard count, a multiple of the task count. Small inputs use fewer tasks."""
        n_tasks = max(
            min(get_shuffle_partitions(spark), entries // _MIN_SHARD_ENTRIES), 1
        )
        return n_tasks * max(math.ceil(entries / (n_tasks * self.shard_entries)), 1)


def message_schema(*payloads: str) -> str:
    """Return the DDL schema for messages with the given binary payload columns."""
    return ", ".join(
        ["addressee long", "sender long", *(f"{name} binary" for name in payloads)]
    )


def pack_messages(
    addressees: np.ndarray, sender: int, **payloads: np.ndarray | pa.Array
) -> pa.RecordBatch:
    """Pack entries into one message per addressee. Each payload array has one item per entry."""
    order = np.argsort(addressees, kind="stable")
    addressees = addressees[order].astype(np.int64)
    bounds = run_bounds(addressees)
    columns = {
        "addressee": addressees[bounds[:-1]],
        "sender": np.full(len(bounds) - 1, sender),
    }
    for name, items in payloads.items():
        if isinstance(items, pa.Array):
            data, offsets = to_flat_bytes(items.take(order))
            columns[name] = from_flat_bytes(data, offsets[bounds])
        else:
            item_bytes = items.itemsize * math.prod(items.shape[1:])
            columns[name] = from_flat_bytes(
                items.take(order, axis=0), bounds * item_bytes
            )
    return pa.record_batch(columns)


def content(messages: pa.RecordBatch, name: str, dtype: type) -> np.ndarray:
    """Unpack the payload column `name` of all messages into one flat array."""
    return to_flat_bytes(messages[name])[0].view(dtype)


def entry_senders(messages: pa.RecordBatch, name: str, dtype: type) -> np.ndarray:
    """Return the sender of each entry in the payload column `name`."""
    entry_counts = np.diff(to_flat_bytes(messages[name])[1]) // np.dtype(dtype).itemsize
    return np.repeat(messages["sender"].to_numpy(), entry_counts)


def process_shard_messages(
    messages: DataFrame,
    n_shards: int,
    handler: Callable[[int, Iterator[Batches]], Batches],
    layout: str,
    readings: int = 2,
) -> DataFrame:
    """Stream each shard's messages to `handler` in `readings` passes and return the replies.

    A handler can aggregate on the first pass and reply on the second, so it only keeps its distinct
    keys in memory while the messages stay in Spark, which can spill them. Messages arrive in a
    deterministic order, so a retried task produces identical replies.
    """

    def process_shard(shard: int, batches: Batches) -> Batches:
        return handler(
            shard,
            (
                _coalesce_batches(group)
                for _, group in group_batches_by_column(batches, "reading")
            ),
        )

    pass_id = F.explode(F.sequence(F.lit(1), F.lit(readings)))
    sharded_df = repartition_by_shard(messages, "addressee", n_shards).withColumn(
        "reading", pass_id
    )
    sort_cols = ["addressee", "reading", *messages.drop("addressee").columns]
    return map_shards(sharded_df, sort_cols, process_shard, layout)


@dataclass(frozen=True)
class DocumentBlocks:
    """Blocks of documents, checkpointed to shared storage so every pass reads the same blocks."""

    stored: DataFrame
    entries: int
    columns: StructType

    @classmethod
    def of(
        cls,
        docs: DataFrame,
        sizes: TaskSizes,
        prepare: Callable[[pa.RecordBatch], tuple[pa.RecordBatch, int]],
    ) -> Self:
        """Apply `prepare` to each block, checkpoint the results and sum the returned entry counts.

        Within a block, `doc_id` and `text` keep their names; other columns are named by position.
        """

        def pack_blocks(batches: Batches) -> Batches:
            for rows in rebatch_by_text_bytes(batches, sizes.block_bytes):
                prepared, entries = prepare(rows.drop_columns("row"))
                block_id = rows["row"][0].as_py()
                payload = _compress(prepared)
                yield pa.record_batch(
                    [[block_id], [entries], [payload]], ["block", "n", "payload"]
                )

        renamed_df = docs.toDF(*_internal_column_names(docs.schema))
        indexed_df = renamed_df.withColumns(
            {
                "text": F.col("text").cast("string"),
                "row": F.monotonically_increasing_id(),
            }
        )
        blocks_df = checkpoint(
            map_batches(indexed_df, pack_blocks, "block long, n long, payload binary")
        )
        return cls(
            blocks_df.drop("n"), blocks_df.agg(F.sum("n")).first()[0] or 0, docs.schema
        )

    def map(
        self, func: Callable[[int, pa.RecordBatch], pa.RecordBatch], layout: str
    ) -> DataFrame:
        """Apply `func(block_id, rows)` to each block. `layout` is the output schema."""
        schema = arrow_schema(layout)

        def process_blocks(batches: Batches) -> Batches:
            return (
                func(block_id, rows).cast(schema)
                for block_id, rows in _read_blocks(batches)
            )

        return map_batches(self.stored, process_blocks, layout)

    def total_of(
        self, func: Callable[[Batches], np.ndarray], *shape: int
    ) -> np.ndarray:
        """Apply `func` to each task's blocks and sum the resulting partial aggregates."""
        return total_of(
            self.stored,
            lambda batches: func(rows for _, rows in _read_blocks(batches)),
            *shape,
        )

    def map_with(
        self,
        replies: DataFrame,
        func: Callable[[int, pa.RecordBatch, pa.RecordBatch], pa.RecordBatch],
        layout: str | StructType,
    ) -> DataFrame:
        """Cogroup blocks with their replies and apply `func(block_id, rows, replies)` to each."""
        schema = (
            arrow_schema(layout) if isinstance(layout, str) else to_arrow_schema(layout)
        )

        def process_block(block: pa.Table, messages: pa.Table) -> pa.Table:
            ((block_id, rows),) = _read_blocks(block.to_batches())
            reply_batch = pa.record_batch(
                [c.combine_chunks() for c in messages.columns], messages.schema
            )
            return pa.Table.from_batches(
                [func(block_id, rows, reply_batch).cast(schema)]
            )

        def process_and_release(block: pa.Table, messages: pa.Table) -> pa.Table:
            result = process_block(block, messages)
            release_memory()
            return result

        cogrouped = self.stored.groupBy("block").cogroup(replies.groupBy("addressee"))
        return cogrouped.applyInArrow(process_and_release, layout)

    def with_columns(
        self,
        replies: DataFrame,
        func: Callable[[pa.RecordBatch, pa.RecordBatch], Sequence],
        layout: str,
        without: Sequence[str] = (),
    ) -> DataFrame:
        """Return the documents with the columns computed by `func(rows, replies)` per block."""
        new_fields = StructType.fromDDL(layout)
        passthrough = {
            internal: field
            for internal, field in zip(
                _internal_column_names(self.columns), self.columns, strict=True
            )
            if field.name.lower() not in {*new_fields.names, *without}
        }
        schema = StructType(
            [*(StructField(n, f.dataType) for n, f in passthrough.items()), *new_fields]
        )
        input_cols = list(passthrough)
        names = schema.names

        def add_columns(
            _: int, rows: pa.RecordBatch, messages: pa.RecordBatch
        ) -> pa.RecordBatch:
            return pa.record_batch(
                [*rows.select(input_cols).columns, *func(rows, messages)], names
            )

        result = self.map_with(replies, add_columns, schema)
        return result.toDF(
            *(field.name for field in passthrough.values()), *new_fields.names
        )


def _read_blocks(batches: Batches) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Decompress stored blocks one at a time, yielding `(block_id, rows)`."""
    options = pa.ipc.IpcReadOptions(use_threads=False)
    for batch in batches:
        for block_id, payload in zip(batch["block"], batch["payload"], strict=True):
            with pa.ipc.open_stream(payload.as_py(), options=options) as reader:
                yield block_id.as_py(), reader.read_next_batch()


def _compress(rows: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(
        compression=pa.Codec("zstd", _ZSTD_LEVEL), use_threads=False
    )
    with pa.ipc.new_stream(sink, rows.schema, options=options) as writer:
        writer.write_batch(rows)
    return sink.getvalue().to_pybytes()


def _internal_column_names(schema: StructType) -> list[str]:
    names = [name.lower() for name in schema.names]
    return [
        name if name in ("doc_id", "text") else f"_{i}" for i, name in enumerate(names)
    ]


def _coalesce_batches(batches: Batches) -> Batches:
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= READ_AT_ONCE_BYTES:
            yield pa.concat_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer)
