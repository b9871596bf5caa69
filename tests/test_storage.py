"""Tests for table storage and the feature store."""

import json
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from driftwatch.plans import features, ingestion, scoring
from driftwatch.schema import (
    CENSUS_RAW_SCHEMA,
    FEATURE_TABLE_SCHEMA,
    INFERENCE_LOG_SCHEMA,
)
from driftwatch.session import CHECKPOINT_DIR_CONF, create_dataframe
from driftwatch.sources import files
from driftwatch.sources import table as table_module
from driftwatch.sources.feature_store import INFERENCES, TEST, TRAIN, FeatureStore
from driftwatch.sources.history import read_matching_rows
from driftwatch.sources.manifest import (
    ConcurrentWriteError,
    CheckpointMismatchError,
    WriteTag,
)
from driftwatch.sources.table import partition_by_day, partition_by_id_range
from driftwatch.sources.workspace import Workspace
from tests.support import assert_same_rows, collect_by_key, make_person_rows

RUN_AT = datetime(2025, 5, 2)


def test_workspace_defaults_to_unique_path_in_checkpoint_dir(spark):
    assert Workspace(spark).path.startswith(spark.conf.get(CHECKPOINT_DIR_CONF))
    assert Workspace(spark).path != Workspace(spark).path


def test_failed_write_leaves_table_unchanged(spark, workspace):
    table = workspace.table("numbers", "id bigint")
    table.replace(spark.range(3))
    failing_df = spark.range(100).selectExpr(
        "IF(id = 99, raise_error('stop'), id) AS id"
    )
    for write in (table.replace, table.append):
        with pytest.raises((PySparkException, Py4JError)):
            write(failing_df)
    assert sorted(table.read().collect()) == [(0,), (1,), (2,)]


def test_upserts_keep_latest_rows_after_compaction_and_skip_committed_tags(
    spark, workspace, monkeypatch
):
    monkeypatch.setattr(table_module, "MAX_UNMERGED_WRITES", 2)
    table = workspace.table("latest", "id bigint, batch int", key=["id"])
    for batch_id in (0, 1, 2, 0):
        table.append(
            spark.range(batch_id, batch_id + 2).withColumn("batch", F.lit(batch_id)),
            f"b{batch_id}",
        )
    assert sorted(table.read().collect()) == [(0, 0), (1, 1), (2, 2), (3, 2)]
    assert sorted(table.read(without="b2").collect()) == [(0, 0), (1, 1), (2, 1)]


def test_compaction_merges_each_append_once_and_preserves_tags(
    spark, workspace, monkeypatch
):
    monkeypatch.setattr(table_module, "MAX_UNMERGED_WRITES", 2)
    table = workspace.table(
        "log", "id bigint, day date", folders=partition_by_day("day")
    )
    for batch_id in (0, 1, 2, 3, 4, 1):
        df = spark.range(batch_id, batch_id + 1).selectExpr(
            "id", "DATE '2025-04-01' AS day"
        )
        assert table.append(df, f"b{batch_id}").first().id == batch_id
    assert sorted(row.id for row in table.read().collect()) == [0, 1, 2, 3, 4]
    assert sorted(row.id for row in table.read(without="b4").collect()) == [0, 1, 2, 3]
    assert len(table.read().inputFiles()) == 2


def test_daily_write_cost_does_not_grow_with_table_history(
    spark, workspace, monkeypatch
):
    monkeypatch.setattr(table_module, "MAX_UNMERGED_WRITES", 2)
    monkeypatch.setattr("driftwatch.sources.manifest.COMMITS_PER_SNAPSHOT", 2)
    read_paths, listed_paths = [], []
    for name, calls in (("read_text", read_paths), ("list_names", listed_paths)):
        original_fn = getattr(files, name)
        monkeypatch.setattr(
            files, name, lambda s, p, f=original_fn, c=calls: c.append(p) or f(s, p)
        )

    def open_table():
        key = ["day", "id"]
        return workspace.table(
            "counts", "day date, id int", key=key, folders=partition_by_day("day")
        )

    rows_written = []
    for day in range(4):
        for batch_index in range(4):
            df = spark.range(batch_index, batch_index + 2, 1, 1)
            df = df.withColumn("day", F.date_from_unix_date(F.lit(day)))
            read_paths.clear()
            open_table().append(df, WriteTag("stream", "query", 4 * day + batch_index))
            assert len(read_paths) <= 2
        data_files = Path(open_table().path).rglob("*.parquet")
        rows_written.append(sum(pq.read_metadata(file).num_rows for file in data_files))
    assert (
        rows_written[3] - rows_written[2] == rows_written[2] - rows_written[1] < 3 * 8
    )
    assert all("/commit=" in path for path in listed_paths)
    table = open_table()
    assert (
        table.read().count() == 4 * 5
        and len(table.read(parts=["1970-01-02"]).inputFiles()) == 1
    )
    active_commits = {Path(file).parents[1].name for file in table.read().inputFiles()}
    unused_dirs = (
        path
        for path in Path(table.path).glob("commit=*")
        if path.name not in active_commits
    )
    assert table.unused_folders() == sorted(map(str, unused_dirs))


def test_late_row_lookup_prunes_id_range_partitions(spark, workspace):
    table = workspace.table("seen", "id bigint", folders=partition_by_id_range("id"))
    range_size = 2**table_module.ID_RANGE_BITS
    table.append(spark.range(0, 10 * range_size, range_size // 2, 1))
    batch_df = create_dataframe(
        spark,
        [{"id": range_size}, {"id": 9 * range_size}, {"id": 9 * range_size + 1}],
        "id bigint",
    )
    matched_df = read_matching_rows(table, batch_df, ["id"], "")
    assert sorted(matched_df.collect()) == [(range_size,), (9 * range_size,)]
    assert {Path(file).parent.name for file in matched_df.inputFiles()} == {
        "id_range=1",
        "id_range=9",
    }


def test_append_rejects_different_query_or_stale_batch_id(spark, workspace):
    table = workspace.table("numbers", "id bigint")
    table.append(spark.range(1), WriteTag("stream", "query", 5))
    for tag in (WriteTag("stream", "other query", 5), WriteTag("stream", "query", 4)):
        with pytest.raises(CheckpointMismatchError):
            table.append(spark.range(1), tag)


def test_exactly_one_concurrent_writer_claims_each_path(spark, tmp_path):
    with ThreadPoolExecutor(8) as pool:
        for path in (tmp_path / str(i) for i in range(10)):
            claimed = list(
                pool.map(files.claim, [spark] * 8, [str(path)] * 8, "abcdefgh")
            )
            assert (
                claimed.count(True) == 1
                and path.read_text() == "abcdefgh"[claimed.index(True)]
            )


def test_replace_fails_on_concurrent_append(spark, workspace, monkeypatch):
    table, concurrent_table = (
        workspace.table("numbers", "id bigint") for _ in range(2)
    )
    original_write = DataFrameWriter.parquet

    def write_after_concurrent_append(*args, **kwargs):
        monkeypatch.undo()
        concurrent_table.append(spark.range(1))
        original_write(*args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_after_concurrent_append)
    with pytest.raises(ConcurrentWriteError):
        table.replace(spark.range(5, 9))
    assert table.read().collect() == [(0,)]


def test_compaction_fails_on_concurrent_append_without_data_loss(
    spark, workspace, monkeypatch
):
    monkeypatch.setattr(table_module, "MAX_UNMERGED_WRITES", 2)
    table, concurrent_table = (
        workspace.table("numbers", "id bigint") for _ in range(2)
    )
    for i in (0, 1):
        table.append(spark.range(i, i + 1))

    def inject_concurrent_append(df):
        concurrent_table.append(spark.range(2, 3))
        return df

    monkeypatch.setattr(table, "gathered", inject_concurrent_append)
    with pytest.raises(ConcurrentWriteError):
        table.compact()
    assert sorted(table.read().collect()) == [(0,), (1,), (2,)]


def test_alternating_writers_assign_unique_inference_ids(spark, workspace):
    first_store = FeatureStore(workspace)
    second_store = FeatureStore(workspace)
    scored_df = create_dataframe(
        spark, make_person_rows(2, request_id=lambda i: i), INFERENCE_LOG_SCHEMA
    )
    for store in (first_store, second_store, first_store):
        store.log_inferences(scored_df, ["request_id"], RUN_AT)
    assert sorted(collect_by_key(first_store.read(INFERENCES), "inference_id")) == [
        1,
        2,
        3,
        4,
        5,
        6,
    ]


def test_new_store_has_three_empty_tables_and_rejects_invalid_inputs(spark, workspace):
    store = FeatureStore(workspace)
    df = create_dataframe(spark, make_person_rows(2), FEATURE_TABLE_SCHEMA)
    assert store.list_tables() == [INFERENCES, TEST, TRAIN]
    assert store.inference_count() == 0 and store.inference_window(RUN_AT, 7).isEmpty()
    with pytest.raises(ValueError, match="no table"):
        store.read("customers")
    with pytest.raises(ValueError, match="features go to"):
        store.overwrite_features(INFERENCES, df)
    with pytest.raises(ValueError, match="features go to"):
        store.append_features("customers", df, "row_id")
    with pytest.raises(ValueError, match="lacks.*race"):
        store.load(TRAIN, df.drop("race"))


def test_append_features_matches_columns_by_name_and_starts_ids_at_zero(
    spark, workspace
):
    store = FeatureStore(workspace)
    df = create_dataframe(
        spark,
        make_person_rows(3, record_id=lambda i: -i, age=lambda i: 20 + i),
        CENSUS_RAW_SCHEMA,
    )
    reordered_df = df.select(*reversed(df.columns))
    assert store.append_features(TEST, reordered_df, "record_id", tag="first") == 3
    assert store.append_features(TEST, reordered_df, "record_id", tag="first") == 3
    assert sorted(store.read(TEST).select("row_id", "age").collect()) == [
        (0, 22),
        (1, 21),
        (2, 20),
    ]


def test_log_inferences_preserves_timestamps_and_rejects_missing_columns(
    spark, workspace
):
    store = FeatureStore(workspace)
    event_time = datetime(2025, 4, 1, 12)
    scores = {"prediction": 1, "prediction_proba": 0.7}
    rows = make_person_rows(2, logged_at=lambda i: event_time if i else None, **scores)
    batch_df = create_dataframe(spark, rows, INFERENCE_LOG_SCHEMA).drop(
        "request_id", "caller_id"
    )
    with pytest.raises(ValueError, match="lacks.*prediction"):
        store.log_inferences(batch_df.drop("prediction"), ["inference_id"], RUN_AT)
    for _ in range(2):
        store.log_inferences(batch_df, ["inference_id"], RUN_AT)
    logged_rows = sorted(
        store.read(INFERENCES).select("inference_id", "logged_at").collect()
    )
    assert logged_rows == [(1, RUN_AT), (2, event_time), (3, RUN_AT), (4, event_time)]
    window_df = store.inference_window(RUN_AT, 7)
    assert window_df.count() == 2
    assert (
        "PartitionFilters: [isnotnull(event_date"
        in window_df._jdf.queryExecution().toString()
    )


def test_batch_scoring_preserves_existing_log_rows(spark, odd_dir, workspace):
    appended_df = scoring.score_batch_to_log(spark, odd_dir, workspace.path)
    original_df = spark.read.parquet(f"{odd_dir}/inference_log.parquet")
    stored_by_id = collect_by_key(
        FeatureStore(workspace).read(INFERENCES).select(original_df.columns),
        "inference_id",
    )
    new_rows = [stored_by_id.pop(row.inference_id) for row in appended_df.collect()]
    assert new_rows and all(
        row.request_id is None and row.caller_id is None for row in new_rows
    )
    assert_same_rows(stored_by_id.values(), original_df.collect())


def test_ingestion_accounts_for_every_line_after_rerun(
    spark, odd_dir, odd_rows, workspace
):
    ingestion.ingest_census(spark, odd_dir, workspace.path)
    ingested = collect_by_key(
        ingestion.ingest_census(spark, odd_dir, workspace.path), "record_id"
    )
    rejected = collect_by_key(
        ingestion.rejected_lines_table(workspace).read(), "record_id"
    )
    assert sorted([*ingested, *rejected]) == sorted(
        r["record_id"] for r in odd_rows["census_source"]
    )
    assert {r.reason for r in rejected.values()} == {
        "null_line",
        "repeated_column",
        "field_count",
    }
    report = json.loads(Path(workspace.location("reports/ingestion.json")).read_text())
    assert (report["ingested_rows"], report["rejected_rows"]) == (
        len(ingested),
        len(rejected),
    )
    assert report["class_shares"]["1"] == round(
        sum(r.income for r in ingested.values()) / len(ingested), 3
    )


def test_reinitialising_feature_store_preserves_data(spark, tables, workspace):
    features.init_feature_store(
        spark, tables(features_train=make_person_rows(5)), workspace.path
    )
    summary_df = features.init_feature_store(spark, tables(), workspace.path)
    assert collect_by_key(summary_df, "table_name")[TRAIN] == (TRAIN, 5, 0, 4)
