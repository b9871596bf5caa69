"""Tests for running jobs from the command line with a settings file."""

import pytest

from driftwatch.__main__ import jobs, main
from driftwatch.config import DEFAULT_SETTINGS
from tests.stated_results import BATCH_JOBS, STREAM_JOBS
from tests.support import make_person_rows


def test_all_jobs_are_registered_and_documented():
    registered_jobs = jobs()
    assert {*BATCH_JOBS, *STREAM_JOBS} <= set(registered_jobs.values())
    assert all(job.__doc__ for job in registered_jobs.values())


def test_settings_and_options_are_passed_to_job(spark, tables, tmp_path):
    data_dir = tables(
        inference_log=make_person_rows(3), features_test=make_person_rows(3)
    )
    settings_path = tmp_path / "settings.toml"
    settings_path.write_text(
        "[monitoring]\nas_of = 2025-06-01T00:00:00\nwindow_days = 2\n"
    )
    cases = {
        0: ["read_inference_window", data_dir, "--settings", str(settings_path)],
        7: ["bootstrap_sample", data_dir, "--option", "draws=7"],
    }
    for expected_count, args in cases.items():
        output_path = str(tmp_path / args[0])
        assert main([*args, "--save", output_path]) == 0
        assert spark.read.parquet(output_path).count() == expected_count


def test_failed_stage_returns_nonzero_exit_code(spark, tables):
    assert main(["validate_raw_table", tables(census_raw=make_person_rows(20))]) == 0
    assert (
        main(["validate_raw_table", tables(census_raw=make_person_rows(20, age=5))])
        == 1
    )
    assert main(["evaluate_challenger", tables()]) == 1


def test_rejects_unknown_or_invalid_settings():
    with pytest.raises(ValueError, match="unknown settings"):
        DEFAULT_SETTINGS.changed(modle={"max_depth": 3})
    with pytest.raises(ValueError, match="test_size"):
        DEFAULT_SETTINGS.changed(data={"test_size": 1.5})


@pytest.mark.parametrize(
    ("as_of", "rows"), [("2025-05-05T02:00+02:00", 3), ("2025-05-05T02", 0)]
)
def test_as_of_is_normalized_to_utc(spark, tables, tmp_path, as_of, rows):
    data_dir = tables(inference_log=make_person_rows(3))
    output_path = str(tmp_path / "window")
    assert (
        main(
            ["read_inference_window", data_dir, "--as-of", as_of, "--save", output_path]
        )
        == 0
    )
    assert spark.read.parquet(output_path).count() == rows
