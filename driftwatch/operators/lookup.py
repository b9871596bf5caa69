"""Skew-resistant joins between a large table and a lookup table with few rows per key."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftwatch.session import (
    checkpoint,
    collect_bounded,
    sample_for_partitioning,
    get_shuffle_partitions,
)

BROADCAST_BYTES = 64 * 2**20

_ROW_BYTES, _FIELD_BYTES = 64, 16
_MAX_SALTS = 10_000
_SALT = "_salt"


def estimate_size_in_bytes(rows: DataFrame) -> Column:
    """Return an aggregate that estimates the size of `rows` in a hash table, erring high."""
    row_size = F.lit(_ROW_BYTES + _FIELD_BYTES * len(rows.columns)).cast("bigint")
    for name, dtype in rows.dtypes:
        if dtype == "string" or "<" in dtype:
            # Strings may be stored twice, as key and value; nested values take an 8-byte word each.
            factor = 2 if dtype == "string" else 8
            row_size += factor * F.coalesce(
                F.octet_length(F.col(name).cast("string")), F.lit(0)
            )
    return F.coalesce(F.sum(row_size), F.lit(0))


@dataclass(frozen=True)
class Lookup:
    """A lookup table with at most a few rows per join key, and its estimated size in bytes."""

    rows: DataFrame
    size: int

    @classmethod
    def of(cls, rows: DataFrame) -> "Lookup":
        """Create a lookup, checkpointing `rows` so they are computed only once."""
        return cls.of_stored(checkpoint(rows))

    @classmethod
    def of_stored(cls, rows: DataFrame) -> "Lookup":
        """Create a lookup from rows that are cheap to rescan, and estimate its size."""
        return cls(rows, rows.agg(estimate_size_in_bytes(rows)).first()[0])

    @property
    def is_small(self) -> bool:
        """Whether the lookup is small enough to broadcast."""
        return self.size <= BROADCAST_BYTES

    def join(
        self, rows: DataFrame, on: Sequence[str], how: str, row_id: Column | str
    ) -> DataFrame:
        """Join `rows`, as the left side, to the lookup.

        A small lookup is broadcast. Otherwise both sides are shuffled, and hot keys (those with
        more rows than an average partition) are salted by `row_id` across all partitions.
        """
        if self.is_small:
            return rows.join(F.broadcast(self.rows), list(on), how)
        partitions = min(get_shuffle_partitions(rows.sparkSession), _MAX_SALTS)
        key = F.xxhash64(*on)
        num_salts = F.when(
            key.isin(_find_hot_keys(rows, key, partitions)), partitions
        ).otherwise(1)
        salted = rows.withColumn(_SALT, F.pmod(F.hash(row_id), num_salts))
        replicated = self.rows.withColumn(
            _SALT, F.explode(F.sequence(F.lit(0), num_salts - 1))
        )
        return salted.join(replicated.hint("merge"), [*on, _SALT], how).drop(_SALT)


def _find_hot_keys(rows: DataFrame, key: Column, partitions: int) -> list[int]:
    sample, sample_size = sample_for_partitioning(
        rows.select(key.alias("key")), partitions
    )
    hot_keys = (
        sample.groupBy("key").count().filter(F.col("count") * partitions > sample_size)
    )
    return [row.key for row in collect_bounded(hot_keys, 2 * partitions, "hot keys")]
