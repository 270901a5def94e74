"""Test that job results are unchanged when tasks fail after processing their input, as happens on executor loss."""

from concurrent.futures import ProcessPoolExecutor
from multiprocessing import get_context

import pytest
from pyspark import TaskContext

from feedgauge.llm import jobs
from feedgauge.runtime import build_session, run_concurrently
from tests.llm.corpus import EDGE_CASE_ROWS, generate_text, write_corpus
from tests.support import assert_same_rows

JOB_NAMES = (
    "language_id",
    "substring_dedup",
    "simhash_near_dedup",
    "token_output",
    "sequence_packing",
)
ROWS = [
    *EDGE_CASE_ROWS,
    *[
        (doc_id, f"{generate_text(doc_id % 15)} {generate_text(doc_id % 2)}", "aa")
        for doc_id in range(20)
    ],
]


def run_jobs(spark, location):
    runs = [
        lambda name=name: getattr(jobs, name)(spark, location).toArrow()
        for name in JOB_NAMES
    ]
    return dict(zip(JOB_NAMES, run_concurrently(spark, *runs), strict=True))


def results_after_failures(location, failures):
    """Run the jobs in a new session with task retries enabled.

    The first attempt of each mapInArrow task processes all its batches, writes a marker file to `failures`, then fails.
    """
    spark_conf = {
        "spark.sql.shuffle.partitions": "2",
        "spark.ui.enabled": "false",
        "spark.log.level": "OFF",
    }
    spark = build_session("local[4, 2]", spark_conf)
    dataframe_cls = type(spark.range(0))
    original_map_in_arrow = dataframe_cls.mapInArrow

    def flaky_map_in_arrow(df, func, schema):
        def fail_first_attempt(batches):
            yield from func(batches)
            task_context = TaskContext.get()
            if task_context.attemptNumber() == 0:
                (failures / str(task_context.taskAttemptId())).touch()
                raise OSError("made up for the test")

        return original_map_in_arrow(df, fail_first_attempt, schema)

    dataframe_cls.mapInArrow = flaky_map_in_arrow
    with spark:
        return run_jobs(spark, location)


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    location = write_corpus(tmp_path_factory.mktemp("corpus"), ROWS)
    failures = tmp_path_factory.mktemp("failures")
    with ProcessPoolExecutor(1, get_context("spawn")) as pool:
        retried_future = pool.submit(results_after_failures, location, failures)
        baseline_and_retried = run_jobs(spark, location), retried_future.result()
    assert len(list(failures.iterdir())) >= len(JOB_NAMES)
    return baseline_and_retried


@pytest.mark.parametrize("name", JOB_NAMES)
def test_task_retries_do_not_affect_results(results, name):
    baseline, retried = results
    assert baseline[name].num_rows >= len(ROWS)
    assert_same_rows(retried[name], baseline[name])
