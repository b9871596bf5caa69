"""Tests for data quality thresholds, validation reports and raw value cleaning."""

import json
import math
from pathlib import Path

import pytest

from driftwatch.operators import expectations
from driftwatch.operators.cleaning import clean_features
from driftwatch.operators.deliveries import normalize_columns
from driftwatch.plans import features, validation
from driftwatch.schema import CENSUS_RAW_SCHEMA
from driftwatch.session import create_dataframe
from tests.support import assert_same_rows, make_person_rows


def make_first_n_value_fn(count, value, default):
    return lambda i: value if i < count else default


def test_checks_pass_at_threshold_and_fail_one_row_beyond(spark, tables, workspace):
    cases = [
        ({}, []),
        ({"workclass": make_first_n_value_fn(10, None, "Private")}, []),
        (
            {"workclass": make_first_n_value_fn(11, None, "Private")},
            ["not_null:workclass"],
        ),
        ({"race": make_first_n_value_fn(2, "white", "White")}, []),
        ({"race": make_first_n_value_fn(3, "White ", "White")}, ["in_set:race"]),
        ({"income": make_first_n_value_fn(20, 1, 0)}, []),
        ({"income": make_first_n_value_fn(40, 1, 0)}, []),
        ({"income": make_first_n_value_fn(19, 1, 0)}, ["class_balance:income"]),
        ({"income": make_first_n_value_fn(41, 1, 0)}, ["class_balance:income"]),
        ({"income": None}, ["class_balance:income", "not_null:income"]),
        ({"age": make_first_n_value_fn(50, 17, 90), "race": None}, []),
        ({"age": make_first_n_value_fn(1, 16, 90)}, ["between:age"]),
    ]
    rows = [
        row | {"batch_id": batch_id, "record_id": 100 * batch_id + row["record_id"]}
        for batch_id, (overrides, _) in enumerate(cases)
        for row in make_person_rows(100, **overrides)
    ]
    result_df = validation.validate_batches(
        spark, tables(census_raw=rows), workspace.path
    )
    assert [row.failed_checks for row in sorted(result_df.collect())] == [
        failures for _, failures in cases
    ]
    released_counts = dict(
        workspace.released.read().groupBy("batch_id").count().collect()
    )
    assert released_counts == {
        batch_id: 100 for batch_id, (_, failures) in enumerate(cases) if not failures
    }


def test_reordered_or_missing_columns_fail_validation(spark):
    def get_failed_checks(df):
        report = expectations.suite_report(df, expectations.RAW_TABLE_SUITE).collect()
        return {(row.check_name, row.column_name) for row in report if not row.success}

    raw_df = create_dataframe(spark, make_person_rows(20), CENSUS_RAW_SCHEMA)
    assert get_failed_checks(raw_df) == set()
    assert get_failed_checks(raw_df.select(*reversed(raw_df.columns))) == {
        ("column_order", "*")
    }
    assert get_failed_checks(raw_df.drop("race")) == {
        ("column_order", "*"),
        ("in_set", "race"),
    }


def test_suite_supports_custom_rules_and_escapes_literals(spark):
    allowed_values = ["it's", "a\\b", "${spark.app.name}"]
    df = create_dataframe(
        spark, ({"name": name} for name in (*allowed_values, "x")), "name string"
    )
    suite = [
        expectations.in_set("name", allowed_values, 0.6),
        expectations.RowRule("long_enough", "name", "length(name) < 2"),
    ]
    report_df = expectations.suite_report(df, suite).select(
        "unexpected", "success", "suite_passed"
    )
    assert report_df.collect() == [(1, True, False), (1, False, False)]


def test_validation_failure_is_reported_and_blocks_next_stage(spark, tables, workspace):
    data_dir = tables(census_raw=make_person_rows(20, age=5))
    assert validation.validate_raw_table(spark, data_dir, workspace.path).count() == 21
    report = json.loads(Path(workspace.location(validation.REPORT_FILE)).read_text())
    assert (report["passed_checks"], report["failed_checks"]) == (20, ["between:age"])
    with pytest.raises(validation.ValidationError, match="between:age"):
        features.build_feature_tables(spark, data_dir, workspace.path)
    validation.validate_raw_table(
        spark, tables(census_raw=make_person_rows(20)), workspace.path
    )
    validation.raise_if_validation_failed(workspace)


def test_missing_table_fails_validation(spark, tmp_path):
    report = validation.validate_raw_table(spark, str(tmp_path)).collect()
    assert len(report) == 21 and not any(row.suite_passed for row in report)


def test_report_write_failure_does_not_affect_validation_result(
    spark, tables, tmp_path
):
    file_path = tmp_path / "file"
    file_path.touch()
    report_df = validation.validate_raw_table(
        spark, tables(census_raw=make_person_rows(20)), str(file_path)
    )
    assert report_df.first().suite_passed


def test_union_of_clean_and_quarantined_records_equals_input(spark, odd_dir, workspace):
    validation.quarantine_rows(spark, odd_dir, workspace.path)
    clean_df = validation.clean_records(workspace).read()
    combined_df = clean_df.union(
        validation.quarantine_table(workspace).read().select(*clean_df.columns)
    )
    assert_same_rows(
        combined_df.collect(),
        spark.read.parquet(f"{odd_dir}/census_raw.parquet").collect(),
    )


def test_cleaning_casts_types_and_adds_missing_columns(spark):
    values = (12.9, -2.9, math.nan, math.inf, 1e12, None)
    df = create_dataframe(
        spark, ({"age": value, "sex": 1} for value in values), "age double, sex int"
    )
    cleaned_df = clean_features(df).select("age", "sex", "race", "fnlwgt")
    assert cleaned_df.collect() == [
        (age, "1", "Unknown", 0) for age in (12, -2, 0, 0, 0, 0)
    ]


def test_column_names_are_normalised_unless_they_collide(spark):
    df = spark.sql(
        "SELECT 1 AS `Capital-Gain`, 2 AS `Hours per week`, 3 AS `capital gain`"
    )
    renamed_df = normalize_columns(df.drop("capital gain"))
    assert renamed_df.columns == ["capital_gain", "hours_per_week"]
    with pytest.raises(ValueError, match="collide"):
        normalize_columns(df)


def test_cleaning_trims_only_unicode_whitespace_from_strings_and_numbers(spark):
    pad_chars = [chr(code_point) for code_point in (*range(0x3001), 0xFEFF)]
    rows = (
        {"pad": p, "age": f"{p}7{p}", "race": f"a{p}", "sex": f"{p}~"}
        for p in pad_chars
    )
    schema = "pad string, age string, race string, sex string"
    for row in clean_features(create_dataframe(spark, rows, schema)).collect():
        # Unlike Unicode, Python treats the four separator control characters as whitespace.
        is_whitespace = row.pad.isspace() and row.pad not in "\x1c\x1d\x1e\x1f"
        assert (row.age == 7, row.race == "a", row.sex == "~") == (
            is_whitespace,
        ) * 3, repr(row.pad)
