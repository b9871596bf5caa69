"""Tests for merging batches into the deduplicated inference log."""

import pytest
from pyspark.sql import functions as F

from driftwatch.schema import INFERENCE_LOG_SCHEMA
from driftwatch.session import create_dataframe
from driftwatch.sources.manifest import WriteTag
from driftwatch.sources.table import Table
from driftwatch.streaming.inference_log import DeduplicatedInferenceLog
from tests.support import (
    PERSON,
    assert_same_rows,
    get_physical_plan,
    capture_parquet_writes,
)


def create_inference_log_df(spark, *rows):
    """Create an inference log DataFrame from (inference_id, request_id, model_version) tuples."""
    columns = ("inference_id", "request_id", "model_version")
    return create_dataframe(
        spark, (PERSON | dict(zip(columns, row)) for row in rows), INFERENCE_LOG_SCHEMA
    )


def merged(workspace, *batches):
    dedup_log = DeduplicatedInferenceLog(workspace)
    for batch_id, batch_df in enumerate(batches):
        dedup_log.merge(batch_df, WriteTag("stream", "query", batch_id))
    return dedup_log.read()


def test_batch_is_shuffled_and_sorted_once(spark, workspace, monkeypatch):
    written_dfs = capture_parquet_writes(monkeypatch)
    merged(
        workspace,
        *(
            create_inference_log_df(spark, (inference_id, 1, "9"), (8, 2, "9"))
            for inference_id in (5, 4)
        ),
    )
    first_plan, second_plan = (
        get_physical_plan(df.sortWithinPartitions("id_range")) for df in written_dfs
    )
    assert (first_plan.count("- Exchange "), first_plan.count("Sort [")) == (1, 1)
    # The second exchange shuffles only the stored IDs for requests in the batch.
    assert (second_plan.count("- Exchange "), second_plan.count("Sort [")) == (2, 1)


def test_read_skips_join_when_no_rows_are_superseded(spark, workspace):
    result_df = merged(
        workspace,
        create_inference_log_df(spark, (1, 7, "9")),
        create_inference_log_df(spark, (2, 7, "9"), (3, 8, "9")),
    )
    assert "Join" not in get_physical_plan(
        result_df
    ) and "Exchange" not in get_physical_plan(result_df)
    assert sorted(row.inference_id for row in result_df.collect()) == [1, 3]


@pytest.mark.parametrize("cut", [0, 4, 10])
def test_merge_handles_null_request_ids_duplicate_ids_and_empty_batches(
    spark, workspace, cut
):
    rows = [
        (5, 7, "9"),
        (7, None, "9"),
        (6, 7, "shadow-v9"),
        (20, -3, ""),
        (4, 7, "9"),
        (4, 7, "9"),
        (7, None, "9"),
        (8, None, "9"),
        (21, -3, ""),
        (3, 7, "9"),
    ]
    result_df = merged(
        workspace,
        create_inference_log_df(spark, *rows[:cut]),
        create_inference_log_df(spark, *rows[cut:]),
    )
    expected_rows = [
        (3, 7, "9"),
        (6, 7, "shadow-v9"),
        (7, None, "9"),
        (8, None, "9"),
        (20, -3, ""),
    ]
    assert_same_rows(
        result_df.collect(), create_inference_log_df(spark, *expected_rows).collect()
    )


def test_rows_with_null_version_or_inference_id_are_not_deduplicated(spark, workspace):
    earlier_rows = [(1, 7, None), (None, 8, "9"), (None, None, "9"), (30, 9, "9")]
    later_rows = [(3, 7, None), (4, 8, "9"), (None, None, "9")]
    batches = create_inference_log_df(
        spark, *earlier_rows, (2, 7, None)
    ), create_inference_log_df(spark, *later_rows, (None, 9, "9"))
    assert_same_rows(
        merged(workspace, *batches).collect(),
        create_inference_log_df(spark, *earlier_rows, *later_rows).collect(),
    )


def test_hot_request_id_does_not_skew_partitions(spark, workspace, monkeypatch):
    partition_sizes = []
    original_gathered = Table.gathered

    def record_partition_sizes(table, df, **kwargs):
        partitioned_df = original_gathered(table, df, **kwargs)
        partition_sizes.extend(
            row[1]
            for row in partitioned_df.groupBy(F.spark_partition_id()).count().collect()
        )
        return partitioned_df

    monkeypatch.setattr(Table, "gathered", record_partition_sizes)
    ids_df = spark.range(300_000).selectExpr(
        "id AS inference_id", "id % 2 * id AS request_id"
    )
    batch_df = ids_df.crossJoin(
        create_inference_log_df(spark, (0, 0, "9")).drop(*ids_df.columns)
    )
    result_df = merged(workspace, batch_df)
    assert result_df.count() == 150_001
    assert result_df.filter("request_id = 0").first().inference_id == 0
    assert sum(partition_sizes) == 150_001
