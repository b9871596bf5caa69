"""Check jobs with exact results against reference SQL on sample, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrameWriter

from tests.stated_results import BATCH_JOBS, STREAM_JOBS
from tests.support import assert_matches_sql

JOBS = BATCH_JOBS | STREAM_JOBS
UNSCALABLE_STEPS = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")

# The SQL for these jobs omits features that no row has; `test_drift` covers their empty inputs.
_PER_FEATURE_JOB_NAMES = {
    "drift_check",
    "drift_column_report",
    "drift_history",
    "drift_production_only",
    "train_test_drift",
    "drift_monitor_stream",
}
CASES = [
    pytest.param(folder, job, id=f"{job.__name__}-{folder}")
    for folder in ("given_dir", "odd_dir", "empty_dir")
    for job in JOBS
    if folder != "empty_dir" or job.__name__ not in _PER_FEATURE_JOB_NAMES
]


def assert_scalable(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not [step for step in UNSCALABLE_STEPS if step in plan]


@pytest.fixture(scope="module")
def comparisons(spark, request):
    """Run the selected comparisons concurrently, since one small job leaves most cores idle."""

    def run_and_compare(data_dir, job):
        result_df = job(spark, data_dir)
        assert_matches_sql(result_df, JOBS[job], data_dir)
        assert_scalable(result_df)

    def write_with_plan_check(
        writer, *args, original_write=DataFrameWriter.parquet, **kwargs
    ):
        assert_scalable(writer._df)
        original_write(writer, *args, **kwargs)

    items = request.session.items
    selected_cases = (
        item.callspec.params for item in items if item.module is request.module
    )
    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(4) as pool:
        patch.setattr(DataFrameWriter, "parquet", write_with_plan_check)
        yield {
            (case["folder"], case["job"]): pool.submit(
                run_and_compare, request.getfixturevalue(case["folder"]), case["job"]
            )
            for case in selected_cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("folder", "job"), CASES)
def test_job_matches_reference_sql(comparisons, folder, job):
    comparisons[folder, job].result()
