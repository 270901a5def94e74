from collections import Counter

import pytest

import corpus_pipeline
from feedgauge.llm.tokens import count_tokens
from feedgauge.sources.tables import SnapshotTable
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_ROWS,
    to_row_multiset,
    make_documents_table,
    generate_text,
    add_text_columns,
    write_corpus,
)

# Synthetic benchmark item.
QUESTION = generate_text("question", 15)


def test_each_stage_drops_only_expected_rows(spark, tmp_path):
    clean_rows = [
        (doc_id, generate_text(doc_id, 80, lang), lang)
        for doc_id, lang in enumerate(["aa", "bb", "cc"] * 10)
    ]
    injected_rows = [
        (100, "1234 5678", "aa"),
        (101, None, "aa"),
        (102, "αβγ δεζ ηθι κλμ νξο πρσ", None),
        (110, generate_text("copy"), "aa"),
        (111, generate_text("copy"), "aa"),
        (120, generate_text("near", 3000), "aa"),
        (121, f"{generate_text('near', 3000).upper()} kalo", "aa"),
        (130, f"{generate_text('leak')} {QUESTION}.", "aa"),
    ]
    location = write_corpus(
        tmp_path, clean_rows + injected_rows, benchmark=[(1, QUESTION)]
    )
    plan_df = corpus_pipeline.run_pipeline(spark, location, target=f"{location}/stages")

    expected = Counter(row[:2] for row in clean_rows + injected_rows)
    for (name, _), dropped_ids in zip(
        corpus_pipeline.PIPELINE_STAGES,
        [{100, 101, 102}, {110}, {121}, {130}],
        strict=False,
    ):
        expected = Counter(row for row in expected if row[0] not in dropped_ids)
        stage_df = SnapshotTable(spark, f"{location}/stages/{name}").read()
        assert to_row_multiset(stage_df, "doc_id", "text") == expected
    assert to_row_multiset(
        plan_df.groupBy("doc_id").sum("n_tokens"), "*"
    ) == to_row_multiset(count_tokens(stage_df), "*")


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.PIPELINE_STAGES[:-1])
def test_filter_stage_does_not_modify_edge_case_rows_or_conflicting_columns(
    spark, tmp_path, name, stage
):
    docs = spark.createDataFrame(
        add_text_columns(
            make_documents_table([*EDGE_CASE_ROWS, (1, generate_text(1), "aa")]),
            CONFLICTING_COLUMN_NAMES,
        )
    )
    filtered_df = stage(
        spark, docs, write_corpus(tmp_path, [], benchmark=[(1, "again")])
    )
    assert filtered_df.dtypes == docs.dtypes
    assert Counter() < to_row_multiset(filtered_df, "*") < to_row_multiset(docs, "*")


@pytest.mark.parametrize("rows", [[], [(None, None)], [(1, "42", "aa")]])
def test_empty_or_fully_filtered_corpus_produces_empty_plan(spark, tmp_path, rows):
    plan_df = corpus_pipeline.run_pipeline(spark, write_corpus(tmp_path, rows))
    assert plan_df.isEmpty() and "bin_id" in plan_df.columns
