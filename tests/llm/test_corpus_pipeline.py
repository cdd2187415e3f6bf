"""Tests for the corpus pipeline. The email address used here is fictitious."""

import pytest

import corpus_pipeline
from tallyward.llm.queries import read_corpus_table
from tests.helpers import collect_sorted_tuples
from tests.llm.corpus import (
    make_edge_case_rows,
    make_documents_df,
    generate_text,
    read_table_rows,
)


def run_pipeline_stages(spark, docs_df, data_dir, output_dir):
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs_df, data_dir).write.parquet(str(output_dir / name))
        yield (docs_df := spark.read.parquet(str(output_dir / name)))


def test_each_stage_produces_expected_output(spark, sample_dir, tmp_path):
    benchmark_text = read_table_rows(sample_dir, "benchmark", ("text",))[0][0]
    rows = [
        (1, generate_text(1, 200)),
        (2, "spam " * 50),
        (3, generate_text(1, 195)),
        (4, f"{generate_text(4, 50)} {benchmark_text}"),
        (5, f"{generate_text(5, 20)} someone@example.org"),
    ]
    source_df = make_documents_df(spark, rows).selectExpr(
        "*", "bigint(length(text)) AS n_chars"
    )
    *filtered_dfs, packed_df = run_pipeline_stages(
        spark, source_df, sample_dir, tmp_path
    )
    assert all(df.dtypes == source_df.dtypes for df in filtered_dfs)
    ids_by_stage = [
        [doc_id for (doc_id,) in collect_sorted_tuples(df, "doc_id")]
        for df in (*filtered_dfs, packed_df)
    ]
    assert ids_by_stage == [[1, 3, 4, 5], [1, 4, 5], [1, 5], [1, 5], [1, 5]]
    masked_text = f"{generate_text(5, 20)} [EMAIL]"
    assert collect_sorted_tuples(filtered_dfs[-1], "doc_id", "text", "n_chars")[1] == (
        5,
        masked_text,
        len(masked_text),
    )


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["awkward", "none"])
def test_each_stage_handles_edge_cases(spark, sample_dir, rows):
    source_df = make_documents_df(spark, rows)
    counts = [
        stage(spark, source_df, sample_dir).count()
        for _, stage in corpus_pipeline.STAGES
    ]
    assert counts[:4] == ([11, 16, 21, 21] if rows else [0, 0, 0, 0]) and counts[
        4
    ] >= len(rows)


def test_run_packs_most_sample_documents(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    packed_doc_count = (
        corpus_pipeline.run(spark, data_dir).select("doc_id").distinct().count()
    )
    assert 0.6 < packed_doc_count / read_corpus_table(spark, data_dir).count() < 0.95
