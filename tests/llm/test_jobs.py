"""Tests common to all corpus jobs: SQL parity, edge-case rows, conflicting column names and empty tables."""

from collections import Counter
from functools import cache

import duckdb
import pyarrow as pa
import pytest

from feedgauge.jobs import discover_jobs
from feedgauge.llm import jobs, jobs_sql
from feedgauge.runtime import run_concurrently
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_ROWS,
    make_documents_table,
    generate_text,
    add_text_columns,
    write_corpus,
)
from tests.support import assert_same_rows

JOBS = discover_jobs(jobs)
REFERENCE_QUERIES = {
    "substring_dedup": jobs_sql.SUBSTRING_DEDUP_SQL,
    "benchmark_decontamination": jobs_sql.BENCHMARK_CONTAMINATION_SQL,
    "exact_dedup": jobs_sql.EXACT_DEDUP_SQL,
}
ROWS = [
    *EDGE_CASE_ROWS,
    *[(doc_id, generate_text(doc_id % 15), "aa", "web", 1) for doc_id in range(20)],
]
BENCHMARK = [(1, generate_text(3)), (2, "x"), (None, "again"), (3, None)]
LABELS = [
    (0, 1),
    (1, 0),
    (1, 1),
    (2, None),
    (None, 1),
    (1000, 1),
    (2000, 0),
    (2001, 1),
    (1009, 0),
]


@pytest.fixture(scope="module")
def locations(tmp_path_factory, sample):
    corpora = {
        "odd": (ROWS, BENCHMARK, LABELS),
        "cluttered": (
            add_text_columns(make_documents_table(ROWS), CONFLICTING_COLUMN_NAMES),
            BENCHMARK,
            LABELS,
        ),
        "empty": ([],),
        "nulls": ([(None, None)],),
    }
    corpus_paths = {
        name: write_corpus(tmp_path_factory.mktemp(name), *tables)
        for name, tables in corpora.items()
    }
    return corpus_paths | {"sample": sample}


@pytest.fixture(scope="module")
def results(spark, locations):
    """Return a lookup of a job's results by corpus. Runs are concurrent because small jobs mostly wait on stages."""

    @cache
    def get_job_results(name):
        corpus_names = [
            corpus
            for corpus in locations
            if corpus != "sample" or name in REFERENCE_QUERIES
        ]
        runs = [
            lambda corpus=corpus: JOBS[name](spark, locations[corpus]).toArrow()
            for corpus in corpus_names
        ]
        return dict(zip(corpus_names, run_concurrently(spark, *runs), strict=True))

    return get_job_results


@pytest.mark.parametrize("corpus", ["sample", "odd"])
@pytest.mark.parametrize("name", REFERENCE_QUERIES)
def test_jobs_match_reference_sql(results, locations, name, corpus):
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.read_parquet(f"{locations[corpus]}/{table}.parquet").create_view(
                table
            )
        assert_same_rows(
            results(name)[corpus], pa.table(connection.sql(REFERENCE_QUERIES[name]))
        )


@pytest.mark.parametrize("name", JOBS)
def test_every_edge_case_row_has_a_result(results, name):
    result = results(name)["odd"]
    doc_ids = [
        row["doc_id"] for row in result.to_pylist() if not row.get("token_start")
    ]
    assert Counter(doc_ids) == Counter(row[0] for row in ROWS)
    assert all(
        column.endswith("_id") or not result[column].null_count
        for column in result.column_names
    )


@pytest.mark.parametrize("name", JOBS)
def test_conflicting_column_names_do_not_affect_results(results, name):
    assert_same_rows(results(name)["cluttered"], results(name)["odd"])


@pytest.mark.parametrize("name", JOBS)
def test_handles_empty_and_all_null_tables(results, name):
    assert (results(name)["empty"].num_rows, results(name)["nulls"].num_rows) == (0, 1)
    assert results(name)["empty"].column_names == results(name)["odd"].column_names
