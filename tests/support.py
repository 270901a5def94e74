"""Test helpers for building small input tables and comparing results."""

import math
import uuid
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from feedgauge.jobs import JOBS
from feedgauge.sources.schemas import INPUT_SCHEMAS


def parse_utc(text):
    """Parse an ISO 8601 string as a UTC datetime."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def _make_event(user_id, time, fields):
    time = parse_utc(time) if isinstance(time, str) else time
    loaded_at = fields.pop("loaded_at", None) or time + timedelta(minutes=1)
    loaded_at = parse_utc(loaded_at) if isinstance(loaded_at, str) else loaded_at
    return {
        "user_id": user_id,
        "time": time,
        "os": "iOS",
        "gender": 1,
        "age": 30,
        "loaded_at": loaded_at,
        **fields,
    }


def make_action(user_id, time, kind="view", **fields):
    """Build a feed action row. `loaded_at` defaults to one minute after the event time."""
    return _make_event(
        user_id,
        time,
        {"post_id": 1, "action": kind, "source": "ads", "exp_group": 1, **fields},
    )


def message(user_id, receiver_id, time, **fields):
    """Build a message row. `loaded_at` defaults to one minute after the event time."""
    return _make_event(user_id, time, {"receiver_id": receiver_id, **fields})


def make_experiment(experiment_id=1, start_date="2024-06-01", end_date="2024-06-07"):
    """Build an experiment row with test group 2 and control group 1."""
    dates = {
        "start_date": parse_utc(start_date).date(),
        "end_date": parse_utc(end_date).date(),
    }
    return {
        "experiment_id": experiment_id,
        "test_group": 2,
        "control_group": 1,
        **dates,
    }


def write_tables(base_dir, **tables):
    """Append one Parquet file to each named input table under `base_dir` and return the directory as a string."""
    for name, rows in tables.items():
        path = Path(base_dir) / f"{name}.parquet"
        path.mkdir(parents=True, exist_ok=True)
        table = pa.Table.from_pylist(list(rows), to_arrow_schema(INPUT_SCHEMAS[name]))
        pq.write_table(table, path / f"{uuid.uuid4().hex}.parquet")
    return str(base_dir)


def run_sql(location, query):
    """Run a DuckDB query over the input tables at `location` and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in INPUT_SCHEMAS:
            path = Path(location) / f"{name}.parquet"
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
                )
        return pa.table(connection.sql(query))


def submit_selected_jobs(request, spark, location):
    """Submit the jobs needed by a fixture's selected tests to a thread pool and yield futures keyed by job name.

    On small tables, runtime is mostly overhead from many short stages, so running jobs concurrently saves minutes.
    """
    job_names = [
        test.callspec.params["name"]
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        name: pool.submit(lambda job: job(spark, location).toArrow(), JOBS[name])
        for name in job_names
    }
    pool.shutdown(cancel_futures=True)


def _normalize_type(arrow_type):
    """Strip the time zone and nullability constraints from an Arrow type."""
    if pa.types.is_list(arrow_type):
        return pa.list_(arrow_type.value_type)
    return pa.timestamp("us") if pa.types.is_timestamp(arrow_type) else arrow_type


def _normalize_result(result):
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return table.cast(
        pa.schema([(field.name, _normalize_type(field.type)) for field in table.schema])
    )


def _sorted_rows(table):
    float_indices = [
        index for index, field in enumerate(table.schema) if "double" in str(field.type)
    ]
    sort_indices = [
        index for index in range(table.num_columns) if index not in float_indices
    ] + float_indices
    rows = zip(*(column.to_pylist() for column in table.columns), strict=True)
    return sorted(rows, key=lambda row: [repr(row[index]) for index in sort_indices])


def _is_close(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-8, abs_tol=1e-11)
    if isinstance(left, list | tuple) and isinstance(right, list | tuple):
        return len(left) == len(right) and all(map(_is_close, left, right))
    return left == right


def assert_same_rows(actual, expected):
    """Assert that columns, types and rows match, ignoring row order and floating-point rounding."""
    actual = _normalize_result(actual)
    expected = _normalize_result(expected)
    assert (
        actual.column_names == expected.column_names
    ), f"{actual.column_names} != {expected.column_names}"
    assert (
        actual.schema.types == expected.schema.types
    ), f"{actual.schema.types} != {expected.schema.types}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, expected {expected.num_rows}"
    for row, expected_row in zip(
        _sorted_rows(actual), _sorted_rows(expected), strict=True
    ):
        assert _is_close(row, expected_row), f"{row} != {expected_row}"


def collect_sorted_rows(result, *columns):
    """Collect the given columns (all by default) as sorted tuples, with timestamps as naive UTC datetimes."""
    table = _normalize_result(result.select(*columns) if columns else result)
    rows = zip(*(column.to_pylist() for column in table.columns), strict=True)
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
