"""Tests for CSV file ingestion."""

import pytest
from py4j.protocol import Py4JError
from pyspark.errors import PySparkException

from driftwatch.plans import ingestion

HEADER = "Age,Hours-Per-Week,native country,remark,class"


def write_files(directory, **lines_by_file):
    directory.mkdir()
    for name, lines in lines_by_file.items():
        (directory / f"{name}.csv").write_text("\n".join(lines))
    return str(directory)


def test_casts_columns_by_name_and_quarantines_malformed_lines(
    spark, tmp_path, workspace
):
    # Synthetic lines, two of them intentionally malformed.
    valid_lines = ['41, 38 ,"Korea, South",,>50K.', "12d,?,?,x, <=50K"]
    malformed_lines = ["41,38", "41,38,Peru,,>50K,more"]
    csv_dir = write_files(
        tmp_path / "csv",
        a=[HEADER, *valid_lines, *malformed_lines],
        b=[HEADER, valid_lines[0]],
    )
    raw_rows = ingestion.ingest_csv_files(spark, csv_dir, workspace.path).collect()
    actual = [
        (row.income, row.age, row.hours_per_week, row.native_country, row.sex)
        for row in raw_rows
    ]
    assert sorted(actual) == [
        (0, None, None, None, None),
        *[(1, 41, 38, "Korea, South", None)] * 2,
    ]
    assert (
        len({row.record_id for row in raw_rows}) == 3
        and len({row.batch_id for row in raw_rows}) == 2
    )
    quarantined = ingestion.rejected_lines_table(workspace).read().collect()
    assert sorted(row.record_line for row in quarantined) == malformed_lines


def test_rejects_file_with_mismatched_header(spark, tmp_path, workspace):
    csv_dir = write_files(
        tmp_path / "csv", a=["age,class", "41,>50K"], b=["class,age", ">50K,41"]
    )
    with pytest.raises((PySparkException, Py4JError), match="header does not conform"):
        ingestion.ingest_csv_files(spark, csv_dir, workspace.path)
    assert not workspace.raw.exists()
