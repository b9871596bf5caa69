"""Tests for writes to the date-partitioned inference log."""

from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from driftwatch.schema import INFERENCE_LOG_SCHEMA
from driftwatch.session import create_dataframe
from driftwatch.sources import table as table_module
from driftwatch.sources.feature_store import INFERENCES, FeatureStore
from driftwatch.sources.inputs import read_given
from driftwatch.sources.table import MAX_OPEN_FILES, MAX_OPEN_FILES_CONF
from tests.support import (
    add_file,
    assert_same_rows,
    make_person_rows,
    get_physical_plan,
    capture_parquet_writes,
)


def make_daily_log_rows(*day_offsets):
    """Return one inference log row for each day offset from 2025-04-01."""
    return make_person_rows(
        len(day_offsets),
        logged_at=lambda i: datetime(2025, 4, 1) + timedelta(day_offsets[i]),
    )


@pytest.fixture
def take_over(spark, workspace, tmp_path, monkeypatch):
    """Provide a function that imports log files and asserts that their rows are unchanged.

    It takes one list of rows per file and returns the written DataFrame and output file count.
    """

    def import_log(*files):
        for rows in files:
            add_file(tmp_path, "inference_log", rows)
        store = FeatureStore(workspace)
        writes = capture_parquet_writes(monkeypatch)
        store.take_over_log(str(tmp_path))
        source_df = read_given(spark, str(tmp_path), "inference_log")
        stored_df = store.read(INFERENCES)
        assert_same_rows(
            stored_df.select(source_df.columns).collect(), source_df.collect()
        )
        return writes[0], len(stored_df.inputFiles())

    return import_log


def test_import_avoids_shuffle_when_files_span_few_days(spark, take_over, monkeypatch):
    monkeypatch.setattr(table_module, "MIN_ROWS_PER_FILE", 2)
    written_df, file_count = take_over(
        make_daily_log_rows(0, 1, 0, 1), make_daily_log_rows(2, 1, 2, 2)
    )
    assert "Exchange" not in get_physical_plan(written_df) and file_count == 4
    assert written_df.sparkSession.conf.get(MAX_OPEN_FILES_CONF) == str(MAX_OPEN_FILES)
    assert spark.conf.get(MAX_OPEN_FILES_CONF) == "0"


def test_concurrent_writers_limit_parquet_dictionary_size(take_over, workspace):
    take_over(make_person_rows(40_000, request_id=lambda i: i // 2 * 7**20 % 2**63))
    [file] = Path(workspace.path).rglob("*.parquet")
    column_chunk = pq.read_metadata(file).row_group(0).column(2)
    assert column_chunk.path_in_schema == "request_id"
    assert column_chunk.data_page_offset - column_chunk.dictionary_page_offset < 70_000


def test_import_repartitions_to_avoid_small_files(take_over):
    written_df, file_count = take_over(*[make_daily_log_rows(0, 1, 2)] * 3)
    assert "Exchange" in get_physical_plan(written_df) and file_count == 3


def test_import_repartitions_when_task_would_reach_open_file_limit(take_over):
    written_df, file_count = take_over(make_daily_log_rows(*range(MAX_OPEN_FILES)))
    assert "Exchange" in get_physical_plan(written_df) and file_count == MAX_OPEN_FILES


def test_import_preserves_duplicate_ids_and_null_rows(take_over):
    _, file_count = take_over(
        [
            *make_daily_log_rows(0, 1),
            {},
            *make_daily_log_rows(0, 1),
            *make_person_rows(1, logged_at=None),
        ]
    )
    assert file_count == 3


def test_import_accepts_empty_log(take_over):
    _, file_count = take_over([])
    assert file_count == 0


@pytest.mark.parametrize("own_times", [False, True])
def test_batch_is_reshuffled_after_id_assignment_only_if_it_has_timestamps(
    spark, workspace, monkeypatch, own_times
):
    batch_df = create_dataframe(
        spark, make_daily_log_rows(0, 1, 0, 1) * 2, INFERENCE_LOG_SCHEMA
    )
    batch_df = batch_df if own_times else batch_df.drop("logged_at")
    writes = capture_parquet_writes(monkeypatch)
    stored_df = FeatureStore(workspace).log_inferences(
        batch_df, ["inference_id"], datetime(2025, 5, 2)
    )
    plan = get_physical_plan(writes[0].sortWithinPartitions("event_date"))
    assert plan.count("- Exchange ") == plan.count("Sort [") == (2 if own_times else 1)
    assert len(stored_df.inputFiles()) == (2 if own_times else 1)
    assert sorted(row.inference_id for row in stored_df.collect()) == list(range(1, 9))


def test_empty_batch_without_timestamps_appends_no_rows(spark, workspace, tmp_path):
    add_file(tmp_path, "inference_log", [])
    store = FeatureStore(workspace)
    batch_df = read_given(spark, str(tmp_path), "inference_log")
    stored_df = store.log_inferences(
        batch_df.drop("logged_at"), ["inference_id"], datetime(2025, 5, 2)
    )
    assert stored_df.isEmpty() and store.inference_count() == 0
