"""Compare each exact job's output against its SQL definition or Python reference implementation."""

import tomllib
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from docglean.definitions import sql_definitions
from docglean.jobs import all_jobs
from tests.support.awkward import EdgeCaseGenerator
from tests.support.by_hand import ReferenceJobs
from tests.support.compare import assert_same_rows, collect_rows, run_sql
from tests.support.tables import write_tables

JOBS = all_jobs()
SQL = sql_definitions()
RESULT_COLUMNS = tomllib.loads(
    Path(__file__).with_name("result_columns.toml").read_text()
)
EXACT_JOBS = [name for name in JOBS if name in SQL or hasattr(ReferenceJobs, name)]
# These jobs are checked against error bounds in test_estimates.py.
APPROXIMATE_JOBS = [
    "account_usage_segments",
    "approx_function_reach",
    "approx_gap_quantiles",
    "next_release_forecast",
    "note_category_model",
    "page_change_forecast",
    "page_importance",
    "release_note_topics",
]


class JobRunner:
    """Run the selected jobs on one dataset concurrently, since small jobs are mostly idle."""

    def __init__(self, pool, spark, data_dir, job_names):
        self.data_dir = data_dir
        self.by_hand = ReferenceJobs(data_dir)
        self.running = {name: pool.submit(self._run, spark, name) for name in job_names}

    def _run(self, spark, name):
        result_df = JOBS[name](spark, self.data_dir)
        columns = [f"{column} {dtype}" for column, dtype in result_df.dtypes]
        assert columns == RESULT_COLUMNS[name].split(", ")
        return result_df.toArrow()

    def check(self, name):
        result = self.running[name].result()
        if name in SQL:
            expected = run_sql(SQL[name], self.data_dir)
            assert result.column_names == expected.column_names
            assert_same_rows(result, collect_rows(expected))
        else:
            assert_same_rows(result, getattr(self.by_hand, name)())
        assert result.num_rows > 0


def selected_job_names(request):
    tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    return [test.callspec.params["name"] for test in tests]


@pytest.fixture(scope="module")
def pool():
    executor = ThreadPoolExecutor(6)
    yield executor
    executor.shutdown(cancel_futures=True)


@pytest.fixture(scope="module")
def on_sample(request, pool, spark, sample_data):
    return JobRunner(
        pool, spark, str(sample_data / "sf0.01"), selected_job_names(request)
    )


@pytest.fixture(scope="module")
def on_awkward(request, pool, scattered, tmp_path_factory):
    data_dir = write_tables(
        tmp_path_factory.mktemp("awkward"), **EdgeCaseGenerator(seed=2).tables()
    )
    return JobRunner(pool, scattered, data_dir, selected_job_names(request))


@pytest.fixture(scope="module")
def on_nothing(request, pool, spark, tmp_path_factory):
    return JobRunner(
        pool,
        spark,
        write_tables(tmp_path_factory.mktemp("empty")),
        selected_job_names(request),
    )


def test_every_job_has_test_coverage():
    assert sorted(JOBS) == sorted([*EXACT_JOBS, *APPROXIMATE_JOBS, "live_fetch"])
    assert SQL.keys() <= JOBS.keys()


@pytest.mark.parametrize("name", EXACT_JOBS)
def test_matches_reference_on_sample_data(on_sample, name):
    on_sample.check(name)


@pytest.mark.parametrize("name", EXACT_JOBS)
def test_matches_reference_on_edge_cases(on_awkward, name):
    on_awkward.check(name)


@pytest.mark.parametrize("name", JOBS)
def test_empty_input_returns_no_rows(on_nothing, name):
    assert on_nothing.running[name].result().num_rows == 0
