"""Test that jobs handle empty event tables."""

import pytest

from feedgauge.jobs import JOBS
from tests.awkward_tables import generate_edge_case_tables
from tests.support import assert_same_rows, submit_selected_jobs, run_sql, write_tables
from tests.test_jobs_against_sql import REFERENCE_QUERIES

# These jobs still return rows: the overall load series is zero-filled, and the A/A check reports its empty groups.
ROW_COUNTS_WITHOUT_EVENTS = {
    "aa_split_check": 1,
    "activity_forecast_study": 5,
    "forecast_model_fit": 5,
    "forecast_holdout": 5 * 288,
    "forecast_from_stored_models": 5 * 360,
    "forecast_month_ahead": 720,
    "backtest_predictions": 3 * 28 * 720,
    "backtest_model_scores": 3,
    "backtest_model_selection": 3,
}


@pytest.fixture(scope="module")
def empty(tmp_path_factory):
    tables = {
        name: rows if name in ("experiments", "campaigns") else []
        for name, rows in generate_edge_case_tables().items()
    }
    return write_tables(tmp_path_factory.mktemp("empty"), **tables)


@pytest.fixture(scope="module")
def on_empty(request, spark, empty):
    yield from submit_selected_jobs(request, spark, empty)


@pytest.mark.parametrize(
    "name", [name for name in JOBS if name != "forecast_with_models"]
)
def test_job_handles_empty_event_tables(on_empty, empty, name):
    result = on_empty[name].result()
    if name in REFERENCE_QUERIES:
        assert_same_rows(result, run_sql(empty, REFERENCE_QUERIES[name]))
    else:
        assert result.num_rows == ROW_COUNTS_WITHOUT_EVENTS.get(name, 0)
