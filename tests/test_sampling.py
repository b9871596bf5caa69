"""Tests that splits, samples and perturbations are exact in size, unbiased and layout-independent."""

import math
from collections import Counter
from statistics import mean, median, stdev

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from driftwatch.config import DEFAULT_SETTINGS
from driftwatch.operators import sampling
from driftwatch.operators.perturbation import ATYPICAL_VALUES
from driftwatch.plans import features, what_if
from driftwatch.plans.features_sql import CLEANED_FEATURES
from driftwatch.schema import MONITORED_NUMERIC, CATEGORICAL_FEATURES, VALID_RANGES
from driftwatch.sources.feature_store import TEST, TRAIN, FeatureStore
from tests.support import (
    assert_matches_sql,
    collect_by_key,
    make_person_rows,
    read_table,
    write_tables,
)


@given(
    st.lists(st.integers(1, 10**12), min_size=1, max_size=6),
    st.sampled_from([0.2, 0.35, 0.9]),
)
def test_quotas_sum_to_sample_size_and_are_proportional_within_one_row(sizes, fraction):
    quotas = sampling.proportional_quotas(dict(enumerate(sizes)), fraction)
    sample_size = -(-round(fraction * 100) * sum(sizes) // 100)
    assert sum(quotas.values()) == sample_size
    assert all(
        abs(quotas[i] * sum(sizes) - sample_size * n) < sum(sizes)
        for i, n in enumerate(sizes)
    )


def test_quota_cutoff_is_exact_for_draws_differing_only_in_low_bits(spark):
    df = spark.range(-300, 300)
    quotas = {0: 0, 1: 7, 2: 1000}
    is_sampled = sampling.quota_sample_condition(
        df, F.col("id"), F.expr("pmod(id, 3)"), lambda _: quotas
    )
    expected = [*range(-299, -278, 3), *range(-298, 300, 3)]
    assert sorted(row.id for row in df.filter(is_sampled).collect()) == sorted(expected)


def test_feature_tables_are_stratified_and_contain_each_labelled_record_once(
    spark, given_dir, workspace
):
    features.build_feature_tables(spark, given_dir, workspace.path)
    result_df = features.build_feature_tables(spark, given_dir, workspace.path)
    cleaned_sql = f"SELECT record_id, {CLEANED_FEATURES}, income FROM census_raw WHERE income IN (0, 1)"
    assert_matches_sql(result_df.drop("split_name", "row_id"), cleaned_sql, given_dir)

    rows = result_df.collect()
    store = FeatureStore(workspace)
    for split, table in (("train", TRAIN), ("test", TEST)):
        split_rows = sorted(row[2:] for row in rows if row.split_name == split)
        assert [row[0] for row in split_rows] == list(range(len(split_rows)))
        assert split_rows == sorted(store.read(table).collect())
    test_rows = [row for row in rows if row.split_name == "test"]
    assert len(test_rows) == math.ceil(len(rows) / 5)
    assert (
        abs(
            sum(row.income for row in test_rows)
            - len(test_rows) * mean(row.income for row in rows)
        )
        < 1
    )
    median_id = median(row.record_id for row in rows)
    assert mean(row.record_id <= median_id for row in test_rows) == pytest.approx(
        0.5, abs=0.05
    )


def test_snapshot_is_uniform_sample_and_overwrites_previous(
    spark, given_dir, workspace
):
    train_by_id = {
        row["row_id"]: row for row in read_table(given_dir, "features_train")
    }
    sample = collect_by_key(
        features.sample_reference_snapshot(spark, given_dir, workspace.path), "row_id"
    )
    assert len(sample) == 5000 and all(
        row.asDict() == train_by_id[key] for key, row in sample.items()
    )
    median_id = median(train_by_id)
    assert mean(key <= median_id for key in sample) == pytest.approx(0.5, abs=0.02)

    new_settings = DEFAULT_SETTINGS.changed(
        data={"reference_sample_size": 300, "seed": 1}
    )
    features.sample_reference_snapshot(spark, given_dir, workspace.path, new_settings)
    stored = collect_by_key(workspace.reference_snapshot.read(), "row_id")
    assert len(stored) == 300 and not stored.keys() <= sample.keys()


def test_bootstrap_samples_rows_uniformly(spark, given_dir):
    test_by_id = {
        row["row_id"]: tuple(row.values())
        for row in read_table(given_dir, "features_test")
    }
    draws = collect_by_key(features.bootstrap_sample(spark, given_dir), "draw_no")
    assert sorted(draws) == list(range(len(test_by_id)))
    assert all(row[1:] == test_by_id[row.row_id] for row in draws.values())
    distinct_fraction = len({row.row_id for row in draws.values()}) / len(test_by_id)
    assert distinct_fraction == pytest.approx(0.632, abs=2 / math.sqrt(len(test_by_id)))


def test_bootstrap_can_oversample_rows_with_sparse_ids(spark, tables):
    data_dir = tables(features_test=make_person_rows(3, row_id=lambda i: 1000**i))
    counts_df = (
        features.bootstrap_sample(spark, data_dir, draws=3000).groupBy("row_id").count()
    )
    assert [row["count"] for row in counts_df.collect()] == pytest.approx(
        [1000] * 3, abs=100
    )


RANDOM_JOBS = [
    features.build_feature_tables,
    features.sample_reference_snapshot,
    features.bootstrap_sample,
    what_if.perturb_numerics,
    what_if.perturb_categoricals,
]


@pytest.mark.parametrize("job", RANDOM_JOBS)
def test_random_jobs_are_independent_of_row_order_and_accept_empty_tables(
    spark, odd_dir, odd_rows, empty_dir, tmp_path, job
):
    settings = DEFAULT_SETTINGS.changed(data={"reference_sample_size": 50})
    reversed_dir = write_tables(
        tmp_path, {name: rows[::-1] for name, rows in odd_rows.items()}
    )
    first, second = (
        sorted(job(spark, d, settings=settings).collect())
        for d in (odd_dir, reversed_dir)
    )
    assert first and first == second
    assert job(spark, empty_dir).isEmpty()


def test_numeric_noise_has_expected_mean_and_stddev(spark, given_dir):
    test_rows = read_table(given_dir, "features_test")
    rng = np.random.default_rng(0)
    perturbed_by_id = collect_by_key(
        what_if.perturb_numerics(spark, given_dir), "row_id"
    )
    assert all(
        perturbed_by_id[r["row_id"]][-2:] == (r["fnlwgt"], r["income"])
        for r in test_rows
    )
    for feature in MONITORED_NUMERIC:
        original = [row[feature] for row in test_rows]
        noise = rng.normal(
            0.3 * mean(original), 0.3 * stdev(original), (100, len(test_rows))
        )
        simulated_deltas = (
            np.trunc(np.clip(original + noise, *VALID_RANGES[feature])) - original
        )
        actual_deltas = (
            np.array([perturbed_by_id[row["row_id"]][feature] for row in test_rows])
            - original
        )
        for statistic in (np.mean, np.std):
            expected = statistic(simulated_deltas, axis=1)
            assert statistic(actual_deltas) == pytest.approx(
                expected.mean(), abs=5 * expected.std()
            )


def test_assigns_atypical_values_to_exact_fraction_of_rows(spark, given_dir):
    test_by_id = {row["row_id"]: row for row in read_table(given_dir, "features_test")}
    rows = what_if.perturb_categoricals(spark, given_dir).collect()
    replaced = [row for row in rows if row.replaced]
    assert (len(rows), len(replaced)) == (len(test_by_id), 3 * len(test_by_id) // 10)
    for feature in CATEGORICAL_FEATURES:
        assert all(
            row[feature] == test_by_id[row.row_id][feature]
            for row in rows
            if not row.replaced
        )
        uniform_counts = dict.fromkeys(
            ATYPICAL_VALUES[feature], len(replaced) / len(ATYPICAL_VALUES[feature])
        )
        actual_counts = dict(Counter(row[feature] for row in replaced))
        assert actual_counts == pytest.approx(
            uniform_counts, abs=2.5 * math.sqrt(len(replaced))
        )
    assert len({(row.workclass, row.race) for row in replaced}) == 9


@pytest.mark.parametrize("factor", [-0.1, 1.1, math.nan])
def test_rejects_out_of_range_noise_factor(spark, odd_dir, factor):
    for job in (what_if.perturb_numerics, what_if.perturb_categoricals):
        with pytest.raises(ValueError, match="between 0 and 1"):
            job(spark, odd_dir, noise_factor=factor)
    with pytest.raises(ValueError, match="between 0 and 1"):
        what_if.drift_sensitivity(spark, odd_dir, noise_factors=[0.5, factor])
