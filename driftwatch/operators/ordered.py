"""Running sums, lagged values and row numbers for groups too large for one task.

A window over a whole group sorts it in a single task. These operators instead split each group into
*blocks* that are contiguous in sort order. Each block is aggregated, the small set of aggregates is
accumulated, and each block starts from a carry-over row that summarises all preceding blocks. Block
boundaries affect only load balancing, never results.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from driftwatch.functions.draws import draw
from driftwatch.functions.literals import array_literal
from driftwatch.session import (
    checkpoint,
    collect_bounded,
    sample_for_partitioning,
    get_shuffle_partitions,
)

BLOCK = "_block"
BLOCK_BITS = 16
BLOCKS_PER_TASK = 8
MAX_BLOCKS = 2**15

_CARRY_OVER = "_carried"


def block_count(spark: SparkSession) -> int:
    """Return the number of blocks needed to balance load across shuffle partitions."""
    return min(BLOCKS_PER_TASK * get_shuffle_partitions(spark), MAX_BLOCKS)


def integer_block(number: Column) -> Column:
    """Map distinct 32-bit integers to at most 65,536 blocks of at most 65,536 values each."""
    return F.floor(number / 2**BLOCK_BITS)


def with_bins(rows: DataFrame, edges: Mapping[str, Sequence[float]]) -> DataFrame:
    """Add `<column>_bin` for each column: the number of ascending edges at or below the value."""
    bin_cols = [f"{column}_bin" for column in edges]
    bucketizer = Bucketizer(
        splitsArray=[
            [-math.inf, *inner_edges, math.inf] for inner_edges in edges.values()
        ],
        inputCols=list(edges),
        outputCols=bin_cols,
        handleInvalid="keep",
    )
    return bucketizer.transform(rows).withColumns(
        {name: F.col(name).cast("int") for name in bin_cols}
    )


def with_quantile_blocks(rows: DataFrame, column: str) -> DataFrame:
    """Assign rows to roughly equal-sized blocks by a numeric column. Scans the input twice."""
    num_blocks = block_count(rows.sparkSession)
    sample_df, _ = sample_for_partitioning(rows.select(column), num_blocks)
    quantiles = sample_df.approxQuantile(
        column, [i / num_blocks for i in range(1, num_blocks)], 0.25 / num_blocks
    )
    edges = sorted({quantile for quantile in quantiles if math.isfinite(quantile)}) or [
        0.0
    ]
    return with_bins(rows, {column: edges}).withColumnRenamed(f"{column}_bin", BLOCK)


def with_sorted_blocks(rows: DataFrame, order_cols: Sequence[str]) -> DataFrame:
    """Assign blocks of at most 65,536 rows by any sort key, including string or composite keys.

    Spark resamples the range boundaries for each consumer, so a checkpoint keeps the blocks stable.
    """
    sorted_df = rows.repartitionByRange(*order_cols).sortWithinPartitions(*order_cols)
    position = F.monotonically_increasing_id()
    return checkpoint(sorted_df.withColumn(BLOCK, F.shiftright(position, BLOCK_BITS)))


def prefix_scan(
    rows: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    *,
    sums: Sequence[str] = (),
    previous: Sequence[str] = (),
) -> DataFrame:
    """Compute running sums and lags per group. Rows must already have blocks in sort order.

    Each column in `sums` gets `running_<name>`, its sum up to and including the current row, and
    `total_<name>`, its group total. Each column in `previous` gets `previous_<name>`, its value in
    the preceding row; this requires the first order column to be unique within the group.
    """
    block_stats_df = rows.groupBy(*group_cols, BLOCK).agg(
        *(F.expr(f"sum({name}) AS {name}") for name in sums),
        *(F.expr(f"max_by({name}, {order_cols[0]}) AS {name}") for name in previous),
    )
    group_window = Window.partitionBy(*group_cols).orderBy(BLOCK)
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    carry_over_df = block_stats_df.select(
        *group_cols,
        BLOCK,
        F.lit(True).alias(_CARRY_OVER),
        *(F.sum(name).over(full_window).alias(f"total_{name}") for name in sums),
        *(F.sum(name).over(preceding_window).alias(name) for name in sums),
        *(F.lag(name).over(group_window).alias(name) for name in previous),
    )

    block_window = Window.partitionBy(BLOCK, *group_cols).orderBy(
        F.desc(_CARRY_OVER), *order_cols
    )
    running_window = cumulative_window(block_window)
    new_cols = {f"running_{name}": F.sum(name).over(running_window) for name in sums}
    new_cols |= {
        f"total_{name}": F.first(f"total_{name}").over(running_window) for name in sums
    }
    new_cols |= {
        f"previous_{name}": F.lag(name).over(block_window) for name in previous
    }
    scanned_df = rows.unionByName(carry_over_df, allowMissingColumns=True).withColumns(
        new_cols
    )
    return scanned_df.filter(f"{_CARRY_OVER} IS NULL").drop(_CARRY_OVER, BLOCK)


def cumulative_window(window: WindowSpec) -> WindowSpec:
    """Return the window with a frame from the first row to the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def top_n_per_group(
    rows: DataFrame,
    group_cols: Sequence[Column | str],
    order_cols: Sequence[Column | str],
    count: int,
    rank_col: str = "_rank",
) -> DataFrame:
    """Return the first `count` rows of each group with their 1-based rank.

    Spark applies the rank limit in each task before the shuffle, so whole groups are not shuffled.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*group_cols).orderBy(*order_cols)
    )
    return rows.withColumn(rank_col, row_number).filter(F.col(rank_col) <= count)


def with_row_numbers(
    rows: DataFrame, order_cols: Sequence[str], name: str, start: int = 0
) -> DataFrame:
    """Add consecutive row numbers from `start`, by a unique sort key that begins with an id."""
    return _assign_row_numbers(
        with_quantile_blocks(rows, order_cols[0]), order_cols, name, start
    )


def with_shuffled_row_numbers(
    rows: DataFrame, row_id: str, name: str, start: int = 0, apart: Column | None = None
) -> DataFrame:
    """Add consecutive row numbers from `start`, in a deterministic pseudorandom order.

    Rows matching `apart` get a separate sequence, also from `start`, in the same pass.
    """
    num_bits = (block_count(rows.sparkSession) - 1).bit_length()
    row_hash = draw(row_id, 0, "numbering")
    block = (F.shiftright(row_hash, 64 - num_bits) + 2 ** (num_bits - 1)).cast("int")
    if apart is not None:
        block += apart.cast("int") * 2**num_bits
    return _assign_row_numbers(
        rows.withColumn(BLOCK, block), [row_hash], name, start, restart_at=2**num_bits
    )


def _assign_row_numbers(
    rows: DataFrame,
    order_cols: Sequence[Column | str],
    name: str,
    start: int,
    restart_at: int = 0,
) -> DataFrame:
    block_sizes = dict(
        collect_bounded(rows.groupBy(BLOCK).count(), 2 * MAX_BLOCKS, "blocks")
    )
    offsets = [start]
    for block in range(1, max(block_sizes, default=0) + 1):
        offsets.append(
            start
            if block == restart_at
            else offsets[-1] + block_sizes.get(block - 1, 0)
        )
    row_number = F.row_number().over(Window.partitionBy(BLOCK).orderBy(*order_cols))
    block_offset = array_literal(offsets, "bigint")[F.col(BLOCK)]
    return rows.withColumn(name, block_offset + row_number - 1).drop(BLOCK)
