"""Parquet tables with atomic, idempotent writes.

Each write goes to its own directory and becomes visible once committed to the table's manifest. An
interrupted job leaves an orphaned directory that readers ignore. A table supports one writer at a
time: a conflicting write fails rather than hide the other writer's rows. Files are never deleted.
"""

import itertools
import uuid
from collections import Counter
from collections.abc import Collection, Sequence
from typing import Any, NamedTuple, Self

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from driftwatch.session import create_dataframe, with_session_conf
from driftwatch.sources import files
from driftwatch.sources.manifest import BASE_LEVEL, Manifest, WriteTag, ManifestEntry

# This many writes at one level in a partition are compacted into one at the next level. A row is
# rewritten about four times over a day of 5,760 batches, and never because of other days' rows.
MAX_UNMERGED_WRITES = 8

ID_RANGE_BITS = 20
ID_RANGE_PARTITIONS = 1_024

# Write without a shuffle if each task needs fewer than MAX_OPEN_FILES open files (a few MB of
# memory each) and files average at least MIN_ROWS_PER_FILE rows.
MAX_OPEN_FILES = 32
MIN_ROWS_PER_FILE = 10_000
MAX_OPEN_FILES_CONF = "spark.sql.maxConcurrentOutputFileWriters"

# Keep pages small: each open file buffers a page and a dictionary per column in memory.
SMALL_PAGE_OPTIONS = {
    "parquet.page.size": 2**16,
    "parquet.page.row.count.limit": 2_000,
    "parquet.dictionary.page.size": 2**16,
}

_COMMIT = "commit"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class Partitioning(NamedTuple):
    """A partition column derived from a SQL expression. A schema may list it as its last column."""

    column: str
    kind: str
    expression: str


class KeyRangePartitioner(NamedTuple):
    """Range partitioning that assigns rows with the same key to the same task."""

    key: Sequence[str]
    tasks: int


def partition_by_day(timestamp_column: str) -> Partitioning:
    """Partition by the date of a timestamp column."""
    return Partitioning("event_date", "date", f"CAST({timestamp_column} AS DATE)")


def partition_by_id_range(column: str) -> Partitioning:
    """Partition by ID range. Ranges wrap around so sparse IDs don't create a partition per row."""
    expression = f"pmod(shiftright({column}, {ID_RANGE_BITS}), {ID_RANGE_PARTITIONS})"
    return Partitioning("id_range", "bigint", expression)


def require_columns(rows: DataFrame, required_columns: Sequence[str]) -> None:
    """Raise `ValueError` if any required column is missing."""
    missing = [name for name in required_columns if name not in rows.columns]
    if missing:
        raise ValueError(f"input lacks the columns {missing}")


class Table:
    """A table with a declared schema. Writes resolve columns by name.

    With a `key`, `append` is an upsert: a key's rows from a later write supersede earlier ones.
    A write may be tagged with a name or a micro-batch, and is skipped if that tag is committed.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        layout: str,
        *,
        key: Sequence[str] = (),
        folders: Partitioning | None = None,
    ) -> None:
        self.spark = spark
        self.path = path
        self.layout = layout
        self.schema = StructType.fromDDL(layout)
        self.key = list(key)
        self.folders = folders
        self._known: Manifest | None = None

    def exists(self) -> bool:
        """Return whether the table has been created or written to."""
        return self.revision() > 0

    def revision(self) -> int:
        """Return the current revision, which increases with every commit."""
        return self._manifest().revision

    def has(self, tag: WriteTag | str) -> bool:
        """Return whether the write with this tag has been committed."""
        return self._manifest().written_as(_as_tag(tag)) is not None

    def was_written(self, without: WriteTag | str = "") -> bool:
        """Return whether the table has data files, excluding the write tagged `without`."""
        return bool(self._live(without))

    def parts(self) -> set[str]:
        """Return the values of the non-empty partitions as strings."""
        return {partition for entry in self._live() for partition in entry.parts}

    def part_of_row(self) -> Column:
        """Return an expression for a row's partition value as a string."""
        value = F.expr(self.folders.expression) if self.folders else F.lit("")
        return F.coalesce(value.cast("string"), F.lit(_NULL_PARTITION))

    def create(self) -> Self:
        """Create an empty table if it does not exist."""
        if (manifest := self._manifest()).revision == 0:
            self._known = manifest.commit(
                self.spark, self.path, ManifestEntry("", 0, []), None
            )
        return self

    def replace(self, rows: DataFrame, tag: WriteTag | str = "") -> DataFrame:
        """Overwrite the table with `rows` and return them as stored."""
        return self._rows_of(
            [self._write(self._manifest(), rows, BASE_LEVEL, _as_tag(tag))]
        )

    def append(self, rows: DataFrame, tag: WriteTag | str = "") -> DataFrame:
        """Append `rows` and return them as stored."""
        if not self.has(tag):
            self.compact()
        return self._rows_of([self._write(self._manifest(), rows, 0, _as_tag(tag))])

    def append_measured(
        self,
        rows: DataFrame,
        tag: WriteTag | str,
        *aggregates: Column,
        **constants: Column,
    ) -> tuple[DataFrame, list[Any]]:
        """Append `rows` and return them as stored, with aggregates observed during the write.

        `observe` hides which columns are constant from the optimizer. The given `constants` are
        reapplied after it to avoid sorting by a partition value that all rows share.
        """
        if self.has(tag):
            stored_df = self.append(rows, tag)
            return stored_df, list(stored_df.agg(*aggregates).first())
        observation = Observation()
        metric_names = [f"value_{n}" for n in range(len(aggregates))]
        metrics = (
            aggregate.alias(name)
            for aggregate, name in zip(aggregates, metric_names, strict=True)
        )
        stored_df = self.append(
            rows.observe(observation, *metrics).withColumns(constants), tag
        )
        return stored_df, list(map(observation.get.__getitem__, metric_names))

    def read(
        self, without: WriteTag | str = "", parts: Collection[str] | None = None
    ) -> DataFrame:
        """Read a snapshot unaffected by later writes, pruned to the partitions in `parts` if given.

        A micro-batch passes its own tag as `without`, so a replay sees the same rows as the first run.
        """
        if not self.exists():
            raise FileNotFoundError(f"there is no table at {self.path}")
        live_entries = self._live(without)
        return self._rows_of(
            live_entries if parts is None else _prune_partitions(live_entries, parts)
        )

    def gathered(
        self,
        rows: DataFrame,
        *,
        ranges: KeyRangePartitioner | None = None,
        as_read: bool = False,
        one_part: bool = False,
    ) -> DataFrame:
        """Repartition rows to avoid small files when a shuffle has spread partitions across tasks.

        Adaptive execution still splits a skewed partition across tasks. With `ranges` it is split
        on key boundaries, so a window over the partition and key needs no extra shuffle.

        Set `as_read` for rows straight from a file scan, which are cheap to count per task. If they
        already yield few files, there is no shuffle or sort: tasks keep one open file per partition.
        Set `one_part` to leave shuffled rows of a single partition as is: each task writes one file.
        """
        df = self._placed(rows)
        if one_part:
            return df
        if ranges:
            return df.repartitionByRange(
                ranges.tasks, *self._folder_column(), *ranges.key
            )
        if as_read and self._makes_few_files(df):
            return with_session_conf(
                df, {MAX_OPEN_FILES_CONF: MAX_OPEN_FILES, **SMALL_PAGE_OPTIONS}
            )
        return df.hint("rebalance", *self._folder_column())

    def compact(self) -> None:
        """Compact each partition that has accumulated too many small writes."""
        for level in itertools.count():
            manifest = self._manifest()
            write_counts = Counter(
                partition
                for entry in manifest.live
                if entry.level == level
                for partition in entry.parts
            )
            partitions_to_compact = {
                partition
                for partition, count in write_counts.items()
                if count >= MAX_UNMERGED_WRITES
            }
            if not partitions_to_compact:
                return
            entries = _prune_partitions(
                [entry for entry in manifest.live if entry.level <= level],
                partitions_to_compact,
            )
            self._write(
                manifest, self.gathered(self._rows_of(entries)), level + 1, None
            )

    def unused_folders(self) -> list[str]:
        """List superseded and orphaned write directories, safe to delete when no job is reading."""
        manifest = self._manifest()
        replayable_entries = (entry for _, entry in manifest.last_by_writer.values())
        referenced_dirs = {
            self._folder(entry.name) for entry in (*manifest.live, *replayable_entries)
        }
        lower_bound = self._folder("")
        upper_bound = self._folder(f"{manifest.revision:010d}")
        paths = (
            f"{self.path}/{name}" for name in files.list_names(self.spark, self.path)
        )
        return [
            path
            for path in paths
            if lower_bound < path < upper_bound and path not in referenced_dirs
        ]

    def _manifest(self) -> Manifest:
        last_known = self._known or Manifest.saved_at(self.spark, self.path)
        self._known = manifest = last_known.caught_up(self.spark, self.path)
        return manifest

    def _live(self, without: WriteTag | str = "") -> list[ManifestEntry]:
        manifest = self._manifest()
        excluded = manifest.written_as(_as_tag(without))
        return [
            entry
            for entry in manifest.live
            if excluded is None or entry.name != excluded.name
        ]

    def _write(
        self, manifest: Manifest, rows: DataFrame, level: int, tag: WriteTag | None
    ) -> ManifestEntry:
        rows = self._placed(rows)
        require_columns(rows, self.schema.names)
        if committed_entry := manifest.written_as(tag):
            return committed_entry
        name = f"{manifest.revision:010d}-{uuid.uuid4().hex[:12]}"
        cast_exprs = (
            f"CAST({column} AS {data_type}) AS {column}"
            for column, data_type in self._kinds().items()
        )
        rows.selectExpr(*cast_exprs).write.parquet(
            self._folder(name), partitionBy=self._folder_column()
        )
        entry = ManifestEntry(
            name, level, self._parts_in(name) if self.folders else [""]
        )
        self._known = manifest.commit(self.spark, self.path, entry, tag)
        return entry

    def _rows_of(self, entries: Sequence[ManifestEntry]) -> DataFrame:
        partition_prefix = f"/{self.folders.column}=" if self.folders else ""
        paths = [
            self._folder(entry.name) + partition_prefix + partition
            for entry in entries
            for partition in entry.parts
        ]
        if not paths:
            return create_dataframe(self.spark, [], self.layout)
        column_types = self._kinds() | {_COMMIT: "string"}
        read_schema = ", ".join(
            f"`{column}` {data_type}" for column, data_type in column_types.items()
        )
        df = (
            self.spark.read.schema(read_schema)
            .option("basePath", self.path)
            .parquet(*paths)
        )
        if self.key and len(entries) > 1:
            latest_commit_window = Window.partitionBy(*self.key).orderBy(
                F.desc(_COMMIT)
            )
            df = df.withColumn("_age", F.rank().over(latest_commit_window)).filter(
                "_age = 1"
            )
        return df.selectExpr(*self.schema.names)

    def _placed(self, rows: DataFrame) -> DataFrame:
        if not self.folders:
            return rows
        return rows.withColumn(self.folders.column, F.expr(self.folders.expression))

    def _makes_few_files(self, df: DataFrame) -> bool:
        grouped_by_file = df.groupBy(
            F.spark_partition_id().alias("task"), *self._folder_column()
        )
        task_stats_df = (
            grouped_by_file.count()
            .groupBy("task")
            .agg(F.count("*").alias("files"), F.sum("count").alias("rows"))
        )
        under_open_file_limit = F.max("files") < MAX_OPEN_FILES
        is_single_task = F.count("*") == 1
        meets_min_rows = F.sum("rows") >= F.sum("files") * MIN_ROWS_PER_FILE
        return bool(
            task_stats_df.agg(
                under_open_file_limit & (is_single_task | meets_min_rows)
            ).first()[0]
        )

    def _kinds(self) -> dict[str, str]:
        column_types = {
            field.name: field.dataType.simpleString() for field in self.schema
        }
        return column_types | (
            {self.folders.column: self.folders.kind} if self.folders else {}
        )

    def _folder_column(self) -> list[str]:
        return [self.folders.column] if self.folders else []

    def _folder(self, name: str) -> str:
        return f"{self.path}/{_COMMIT}={name}"

    def _parts_in(self, name: str) -> list[str]:
        children = files.list_names(self.spark, self._folder(name))
        return [child.partition("=")[2] for child in children if "=" in child]


def _as_tag(tag: WriteTag | str) -> WriteTag | None:
    if isinstance(tag, WriteTag):
        return tag
    return WriteTag(str(tag)) if tag else None


def _prune_partitions(
    entries: Sequence[ManifestEntry], parts: Collection[str]
) -> list[ManifestEntry]:
    pruned = (
        entry._replace(parts=sorted(set(entry.parts) & set(parts))) for entry in entries
    )
    return [entry for entry in pruned if entry.parts]
