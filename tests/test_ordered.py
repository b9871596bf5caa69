"""Tests that running sums, row numbers and lookups are independent of partitioning."""

from itertools import accumulate
from random import Random

import pytest
from pyspark.sql import functions as F

from driftwatch.operators import encoding, lookup, ordered
from driftwatch.plans import diagnosis, ingestion, profiles
from driftwatch.session import SizeLimitExceededError, collect_bounded, create_dataframe
from tests.stated_results import BATCH_JOBS
from tests.support import assert_matches_sql, assert_same_rows

BLOCKING_STRATEGIES = {
    "one block": lambda df: df.withColumn(ordered.BLOCK, F.lit(0)),
    "integers": lambda df: df.withColumn(
        ordered.BLOCK, ordered.integer_block(F.col("at"))
    ),
    "quantiles": lambda df: ordered.with_quantile_blocks(df, "at"),
    "sorted": lambda df: ordered.with_sorted_blocks(df, ["team", "at"]),
}


@pytest.mark.parametrize("blocking", BLOCKING_STRATEGIES)
def test_prefix_scan_matches_sequential_scan_per_group(spark, monkeypatch, blocking):
    monkeypatch.setattr(ordered, "BLOCK_BITS", 3)
    rng, rows, expected = Random(1), [], []
    for team, size in {"hot": 200, "small": 1, None: 30}.items():
        times = sorted(rng.sample(range(-400, 400), size))
        amounts = [rng.randint(-5, 5) for _ in times]
        rows += [
            {"team": team, "at": time, "amount": amount}
            for time, amount in zip(times, amounts)
        ]
        sequential_scan = zip(times, accumulate(amounts), [None, *times])
        expected += [
            (team, time, running_sum, sum(amounts), prev_time)
            for time, running_sum, prev_time in sequential_scan
        ]
    rng.shuffle(rows)
    blocks_df = BLOCKING_STRATEGIES[blocking](
        create_dataframe(spark, rows, "team string, at int, amount int")
    )
    scanned_df = ordered.prefix_scan(
        blocks_df, ["team"], ["at"], sums=["amount"], previous=["at"]
    )
    actual_df = scanned_df.select(
        "team", "at", "running_amount", "total_amount", "previous_at"
    )
    assert_same_rows(actual_df.collect(), expected)


def test_quantile_blocks_are_balanced_for_skewed_values(spark):
    skewed_df = spark.range(6400).selectExpr(
        "IF(id % 3 = 0, id / 6400, 0.5 + id * 1e-12) AS score"
    )
    block_sizes_df = (
        ordered.with_quantile_blocks(skewed_df, "score").groupBy(ordered.BLOCK).count()
    )
    assert block_sizes_df.agg(F.max("count")).first()[
        0
    ] <= 2 * 6400 / ordered.block_count(spark)


def test_row_numbers_preserve_order_of_sparse_and_extreme_ids(spark):
    ids = [-(2**63), -5, *range(0, 300, 3), *range(2**60, 2**60 + 50), 2**63 - 1]
    df = create_dataframe(
        spark, ({"id": value} for value in reversed(ids)), "id bigint"
    )
    numbered_df = ordered.with_row_numbers(df, ["id"], "number", start=2**40)
    assert sorted(numbered_df.collect()) == [
        (value, 2**40 + i) for i, value in enumerate(ids)
    ]


def test_shuffled_row_numbers_are_independent_of_partitioning_and_cluster_size(
    spark, monkeypatch
):
    baseline_rows = sorted(
        ordered.with_shuffled_row_numbers(
            spark.range(0, 500, 1, 1), "id", "number"
        ).collect()
    )
    monkeypatch.setattr(ordered, "BLOCKS_PER_TASK", 100)
    repartitioned_df = ordered.with_shuffled_row_numbers(
        spark.range(0, 500, 1, 7), "id", "number"
    )
    assert baseline_rows == sorted(repartitioned_df.collect())
    assert sorted(row.number for row in baseline_rows) == list(range(500))


def test_large_lookup_skips_broadcast_and_salts_hot_key(spark):
    skewed_df = spark.range(3000).selectExpr("id", "IF(id % 3 = 0, 0, id) AS key")
    lookup_df = spark.range(0, 3000, 2).selectExpr("id AS key", "id * 10 AS name")
    joined_df = lookup.Lookup(lookup_df, lookup.BROADCAST_BYTES + 1).join(
        skewed_df, ["key"], "left", "id"
    )
    assert_same_rows(
        joined_df.collect(), skewed_df.join(lookup_df, "key", "left").collect()
    )
    plan = joined_df._jdf.queryExecution().executedPlan().toString()
    assert "Broadcast" not in plan and "_salt" in plan
    assert str(skewed_df.select(F.xxhash64("key")).first()[0]) in plan


@pytest.mark.parametrize(
    "job",
    [
        ingestion.ingest_census,
        profiles.unseen_categories,
        diagnosis.drift_by_caller,
        diagnosis.prediction_drift,
    ],
)
def test_jobs_match_sql_with_lookup_broadcast_disabled(
    spark, odd_dir, monkeypatch, job
):
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", -1)
    monkeypatch.setattr(encoding, "COMMON_CATEGORIES", 2)
    assert_matches_sql(job(spark, odd_dir), BATCH_JOBS[job], odd_dir)


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(5), 5, "rows")) == 5
    with pytest.raises(SizeLimitExceededError):
        collect_bounded(spark.range(6), 5, "rows")
