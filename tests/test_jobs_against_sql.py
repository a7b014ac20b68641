"""Test every job expressible in SQL against its DuckDB reference query, on both typical and edge-case data."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import nullcontext
from importlib import import_module
from importlib.util import find_spec

import pytest
from pyspark.sql import DataFrameWriter

from tallycast.__main__ import available_jobs
from tallycast.jobs.publishing import experiment_log_append
from tallycast.jobs.publishing_sql import RUN_METRICS_SQL
from tests.support import assert_same_rows, cluster_like_plans, physical_plan, run_sql

JOBS = available_jobs()
SLOW_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")


def get_reference_sql(job_name: str) -> str | None:
    module = f"{JOBS[job_name].__module__}_sql"
    return find_spec(module) and getattr(
        import_module(module), f"{job_name.upper()}_SQL", None
    )


def assert_no_slow_operators(df) -> None:
    plan = physical_plan(df)
    assert not [operator for operator in SLOW_OPERATORS if operator in plan]


@pytest.fixture(scope="module", autouse=True)
def every_step_is_inspected(spark) -> Iterator[None]:
    """Check for slow operators at each checkpoint and write, since the final plan omits the lineage before them."""

    def with_plan_check(method, get_df):
        def wrapper(self, *args, **kwargs):
            assert_no_slow_operators(get_df(self))
            return method(self, *args, **kwargs)

        return wrapper

    df_class = type(spark.range(0))
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            df_class, "checkpoint", with_plan_check(df_class.checkpoint, lambda df: df)
        )
        for name in ("parquet", "csv", "saveAsTable"):
            patch.setattr(
                DataFrameWriter,
                name,
                with_plan_check(
                    getattr(DataFrameWriter, name), lambda writer: writer._df
                ),
            )
        yield


@pytest.fixture(scope="module", params=["tiny_dir", "awkward_dir"])
def outcomes(request, spark) -> Iterator[dict[str, Future]]:
    """Yield a future of (Spark result, SQL result) per selected job. Small jobs mostly wait, so run them concurrently."""
    data_dir = request.getfixturevalue(request.param)
    selected_jobs = [
        test.callspec.params["name"]
        for test in request.session.items
        if "outcomes" in test.fixturenames
    ]

    def run_job_and_sql(name: str) -> tuple:
        result_df = JOBS[name](spark, data_dir)
        assert_no_slow_operators(result_df)
        return result_df.toArrow(), run_sql(data_dir, get_reference_sql(name))

    with (
        cluster_like_plans(spark) if request.param == "awkward_dir" else nullcontext()
    ), ThreadPoolExecutor(6) as pool:
        yield {
            name: pool.submit(run_job_and_sql, name)
            for name in dict.fromkeys(selected_jobs)
        }


@pytest.mark.parametrize("name", [name for name in JOBS if get_reference_sql(name)])
def test_job_matches_reference_sql(outcomes, name):
    actual, expected = outcomes[name].result()
    assert actual.num_rows > 0
    assert_same_rows(actual, expected)


def test_experiment_log_append_is_idempotent(spark, awkward_dir, tmp_path):
    first = experiment_log_append(
        spark, awkward_dir, table=str(tmp_path / "log")
    ).toArrow()
    second = experiment_log_append(spark, awkward_dir, table=str(tmp_path / "log"))
    assert_same_rows(second, first)
    assert_same_rows(second.drop("logged_at"), run_sql(awkward_dir, RUN_METRICS_SQL))
