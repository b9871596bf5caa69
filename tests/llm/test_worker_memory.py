"""Tests that tasks release unused memory on completion, keeping idle worker memory usage low."""

import pyarrow.compute as pc

from driftwatch.llm import tasks


def test_each_task_releases_memory_once(spark, monkeypatch):
    release_count = spark.sparkContext.accumulator(0)
    monkeypatch.setattr(tasks, "release_memory", lambda: release_count.add(1))
    docs_df = spark.range(0, 3_000, numPartitions=3).selectExpr(
        "id % 5 AS shard", "'four' AS text"
    )

    sizes_df = tasks.with_text_columns(
        docs_df, "size int", lambda texts: [pc.binary_length(texts)]
    )
    assert [row.size for row in sizes_df.collect()] == [4] * 3_000
    assert release_count.value == 3

    passthrough_df = tasks.map_shards(
        docs_df, ["shard"], lambda _, shard: shard, "shard long, text string"
    )
    assert len(passthrough_df.collect()) == 3_000
    assert release_count.value == 6
