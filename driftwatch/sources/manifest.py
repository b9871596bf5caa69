"""The commit log and manifest that track which writes make up a table.

A write commits by claiming the next sequence number in `_commits`, which only one writer can do.
The manifest is snapshotted every few commits. Readers load the snapshot and fetch later commits by
file name, so no directory listing is needed and the time to open a table does not grow with its age.
"""

import json
from typing import NamedTuple, Self

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

from driftwatch.sources import files

COMMITS_PER_SNAPSHOT = 16

# Compaction level of a full table overwrite. Appends have level 0.
BASE_LEVEL = 1_000


class ConcurrentWriteError(RuntimeError):
    """Another writer changed the table while this write was in progress."""


class CheckpointMismatchError(RuntimeError):
    """A stream's checkpoint doesn't continue the batches that the table has from that stream."""


class WriteTag(NamedTuple):
    """Idempotency key for a write. Only the latest tag of each writer is retained."""

    writer: str
    query_id: str = ""
    batch: int = 0


class ManifestEntry(NamedTuple):
    """A write's directory and its live partitions, in which it supersedes all lower levels."""

    name: str
    level: int
    parts: list[str]


class Manifest(NamedTuple):
    """The state of a table after `revision` commits."""

    revision: int
    live: list[ManifestEntry]
    last_by_writer: dict[str, tuple[WriteTag, ManifestEntry]]

    @classmethod
    def saved_at(cls, spark: SparkSession, path: str) -> Self:
        """Load the latest snapshot, which may be a few commits behind."""
        try:
            revision, live, last_writes = files.read_json(spark, _snapshot_path(path))
        except (FileNotFoundError, Py4JJavaError):
            # No snapshot exists yet, or it is being replaced. Replaying the log gives the same state.
            return cls(0, [], {})
        last_by_writer = {
            writer: (WriteTag(*tag), ManifestEntry(*entry))
            for writer, (tag, entry) in last_writes.items()
        }
        return cls(revision, [ManifestEntry(*entry) for entry in live], last_by_writer)

    def caught_up(self, spark: SparkSession, path: str) -> Self:
        """Replay any newer commits and return the current manifest."""
        manifest = self
        while files.exists(spark, commit_path := _commit_path(path, manifest.revision)):
            entry, tag = files.read_json(spark, commit_path)
            manifest = manifest._after(ManifestEntry(*entry), tag and WriteTag(*tag))
        return manifest

    def commit(
        self, spark: SparkSession, path: str, entry: ManifestEntry, tag: WriteTag | None
    ) -> Self:
        """Commit a write, raising `ConcurrentWriteError` if this manifest is stale."""
        if not files.claim(
            spark, _commit_path(path, self.revision), json.dumps([entry, tag])
        ):
            raise ConcurrentWriteError(f"{path} was changed by another writer")
        manifest = self._after(entry, tag)
        if manifest.revision % COMMITS_PER_SNAPSHOT == 0:
            files.write_text(spark, _snapshot_path(path), json.dumps(manifest))
        return manifest

    def written_as(self, tag: WriteTag | None) -> ManifestEntry | None:
        """Return the entry committed with `tag`, if any."""
        if tag is None or tag.writer not in self.last_by_writer:
            return None
        last_tag, entry = self.last_by_writer[tag.writer]
        if tag.query_id != last_tag.query_id or tag.batch < last_tag.batch:
            raise CheckpointMismatchError(
                f"{tag} can't follow {last_tag}: restore the stream's checkpoint"
            )
        return entry if tag == last_tag else None

    def _after(self, new_entry: ManifestEntry, tag: WriteTag | None) -> Self:
        written_partitions = set(new_entry.parts)
        previous_entries = (
            (
                entry._replace(parts=sorted(set(entry.parts) - written_partitions))
                if entry.level < new_entry.level
                else entry
            )
            for entry in ([] if new_entry.level == BASE_LEVEL else self.live)
        )
        return self._replace(
            revision=self.revision + 1,
            live=[entry for entry in (*previous_entries, new_entry) if entry.parts],
            last_by_writer=self.last_by_writer
            | ({tag.writer: (tag, new_entry)} if tag else {}),
        )


def _snapshot_path(table_path: str) -> str:
    return f"{table_path}/_manifest.json"


def _commit_path(table_path: str, revision: int) -> str:
    return f"{table_path}/_commits/{revision // 10_000}/{revision}.json"
