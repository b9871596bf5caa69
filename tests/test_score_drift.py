"""Tests that scores to be sorted are split into range partitions of bounded size."""

from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from driftwatch.operators import score_drift
from driftwatch.plans import diagnosis
from tests.brute_force import scaled_wasserstein
from tests.support import make_person_rows


def test_partitions_scale_with_log_size_without_skew_from_duplicate_scores(
    spark, tables, monkeypatch
):
    scores = np.random.default_rng(0).uniform(0.5, 1, 3_000).astype(np.float32)
    scores[:1_000] = 0.75
    scores_by_day = {1: scores.tolist(), 2: (scores + np.float32(1e-5)).tolist()}
    rows = [
        row
        for day, daily_scores in scores_by_day.items()
        for row in make_person_rows(
            3_000,
            logged_at=datetime(2025, 4, day),
            prediction_proba=daily_scores.__getitem__,
        )
    ]
    partition_sizes = []
    partition_by_range = score_drift._dealt_by_range

    def record_partition_sizes(*args):
        partitioned_df = partition_by_range(*args)
        partition_sizes.extend(
            size
            for _, size in partitioned_df.groupBy(F.spark_partition_id())
            .count()
            .collect()
        )
        return partitioned_df

    monkeypatch.setattr(score_drift, "ROWS_PER_TASK", 100)
    monkeypatch.setattr(score_drift, "_dealt_by_range", record_partition_sizes)
    (actual,) = diagnosis.prediction_drift(spark, tables(inference_log=rows)).collect()
    assert actual.distance == pytest.approx(scaled_wasserstein(*scores_by_day.values()))
    assert sum(partition_sizes) > 3_900 and max(partition_sizes) < 400
