"""Test jobs against hand-computed results and validation rules against the allowed categories."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from driftwatch.plans import validation
from tests.support import assert_same_rows, make_person_rows, write_tables
from tests.worked_examples import EXAMPLES

# Census categories are hardcoded so that an incorrect library constant fails the test.
ALLOWED = {
    "workclass": "Private Self-emp-not-inc Self-emp-inc Federal-gov Local-gov State-gov "
    "Without-pay Never-worked",
    "education": "Preschool 1st-4th 5th-6th 7th-8th 9th 10th 11th 12th HS-grad Some-college "
    "Assoc-voc Assoc-acdm Bachelors Masters Prof-school Doctorate",
    "marital_status": "Married-civ-spouse Divorced Never-married Separated Widowed "
    "Married-spouse-absent Married-AF-spouse",
    "relationship": "Wife Own-child Husband Not-in-family Other-relative Unmarried",
    "race": "White Asian-Pac-Islander Amer-Indian-Eskimo Other Black",
    "sex": "Male Female",
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """Yield result futures by job. Jobs run concurrently, as one alone leaves most cores idle."""

    def run_example(example, data_dir):
        result_df = example.job(spark, write_tables(data_dir, example.tables))
        return result_df.filter(example.where).collect()

    with ThreadPoolExecutor(4) as pool:
        yield {
            e.job: pool.submit(run_example, e, tmp_path_factory.mktemp("example"))
            for e in EXAMPLES
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("example", EXAMPLES, ids=lambda example: example.job.__name__)
def test_job_returns_expected_rows(results, example):
    assert_same_rows(results[example.job].result(), example.expected)


def test_each_column_accepts_only_its_allowed_categories(spark, tables):
    values = [value for categories in ALLOWED.values() for value in categories.split()]
    records = make_person_rows(
        len(values), **dict.fromkeys(ALLOWED, values.__getitem__)
    )
    quarantined_rows = validation.quarantine_rows(
        spark, tables(census_raw=records)
    ).collect()
    assert len(quarantined_rows) == len(values)
    for row in quarantined_rows:
        invalid_cols = {
            col for col in ALLOWED if values[row.record_id] not in ALLOWED[col].split()
        }
        assert set(row.violations) == {f"in_set:{col}" for col in invalid_cols}
