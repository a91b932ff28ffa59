"""Check that each job with a reference SQL query matches it and has a scalable physical plan."""

import re
from concurrent.futures import ThreadPoolExecutor
from importlib import import_module
from importlib.util import find_spec

import pytest
from pyspark.sql import DataFrameWriter

from hearthline.cli import discover_jobs
from hearthline.sources.tables import read_table
from tests.support import assert_same_rows, get_physical_plan, run_sql


def get_reference_sql(job) -> str | None:
    module_name = f"{job.__module__}_sql"
    return (
        getattr(import_module(module_name), job.__name__.upper(), None)
        if find_spec(module_name)
        else None
    )


JOBS_WITH_SQL = {
    name: job for name, job in discover_jobs().items() if get_reference_sql(job)
}


def _assert_scalable_plan(df):
    assert not re.search("Cartesian|NestedLoop|EvalPython", get_physical_plan(df))


@pytest.fixture(scope="module", autouse=True)
def plans_are_checked_before_each_write():
    original_write = DataFrameWriter.parquet

    def write_with_plan_check(writer, *args, **kwargs):
        _assert_scalable_plan(writer._df)
        original_write(writer, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", write_with_plan_check)
        yield


def _check(spark, name, data_dir, plain_dir=None):
    result_df = JOBS_WITH_SQL[name](spark, data_dir)
    _assert_scalable_plan(result_df)
    assert_same_rows(
        result_df,
        run_sql(get_reference_sql(JOBS_WITH_SQL[name]), plain_dir or data_dir),
    )


def _check_jobs_concurrently(spark, request, *data_dirs):
    """Check the jobs for all selected tests concurrently, since one job leaves most cores idle."""
    selected_tests = (
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    )
    job_names = [test.callspec.params["name"] for test in selected_tests]
    with ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(_check, spark, name, *data_dirs) for name in job_names
        }


@pytest.fixture(scope="module")
def on_sample(spark, request, sample_dir):
    return _check_jobs_concurrently(spark, request, sample_dir)


def test_most_jobs_have_reference_sql():
    assert len(JOBS_WITH_SQL) >= 66


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_sql_on_sample_data(on_sample, name):
    on_sample[name].result()
