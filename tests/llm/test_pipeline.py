"""Tests for the corpus pipeline. The documents and email address are synthetic."""

import pytest
from pyspark.sql.functions import length, lit

import corpus_pipeline
from ledgerloom.llm.tokenizer import load_tokenizer, pack_ids
from ledgerloom.session import create_local_dataframe
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    apply_random_edits,
    generate_text,
    to_sorted_tuples,
)
from tests.support import Stopped

BENCHMARK_ITEM = f"{generate_text('question', 25)}? {generate_text('answer', 5)}."


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("corpus")
    rows = [
        (1, generate_text(1, 100)),
        (2, apply_random_edits(generate_text(1, 100), 0, 1)),
        (3, generate_text(3, 100).replace(" ", " | ")),
        (4, f"{generate_text(4, 100)} {BENCHMARK_ITEM}"),
        (5, f"{generate_text(5, 100)} someone@mail.test"),
        (6, generate_text(6, 49)),
        (7, generate_text(6, 52)),
    ]
    docs_df = documents(spark, rows + EDGE_CASE_ROWS).withColumn(
        "n_chars", length("text")
    )
    docs_df.write.parquet(str(input_dir / "documents.parquet"))
    items_df = create_local_dataframe(
        spark, [(0, BENCHMARK_ITEM), (1, None)], "item_id long, text string"
    )
    items_df.write.parquet(str(input_dir / "benchmark.parquet"))
    return str(input_dir)


def test_each_stage_consumes_previous_stage_output(spark, corpus_dir):
    encode = load_tokenizer(spark).encoder()
    expected = {
        1: generate_text(1, 100),
        5: f"{generate_text(5, 100)} [EMAIL]",
        7: generate_text(6, 52),
    }
    packed_rows = corpus_pipeline.run(spark, corpus_dir).collect()
    assert len({row.sequence_id for row in packed_rows}) == 1
    actual = {row.doc_id: row.ids for row in packed_rows}
    assert actual == {
        doc_id: encode(text) + pack_ids([0]) for doc_id, text in expected.items()
    }


@pytest.mark.parametrize("rows", [[], EDGE_CASE_ROWS], ids=["empty", "odd"])
@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_cases_and_empty_input(
    spark, corpus_dir, name, stage, rows
):
    docs_df = documents(spark, rows)
    result_df = stage(spark, docs_df, corpus_dir)
    expected = {"quality_rules": [], "near_duplicates": list(set(rows))}.get(name, rows)
    assert to_sorted_tuples(result_df, "doc_id") == to_sorted_tuples(
        [row[:1] for row in expected]
    )
    assert name == "packing" or result_df.dtypes == docs_df.dtypes


def test_interrupted_run_resumes_and_new_input_starts_new_run(
    spark, tmp_path, monkeypatch
):
    input_dir = str(tmp_path)
    work_dir = str(tmp_path / "work")
    calls = []

    def make_stage(name):
        def stage(spark, docs, sf_dir):
            calls.append(name)
            if calls == ["first", "second"]:
                raise Stopped
            return docs

        return name, stage

    def append_row(table, doc_id):
        documents(spark, [(doc_id, "text")]).write.parquet(
            f"{input_dir}/{table}.parquet", "append"
        )

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [make_stage("first"), make_stage("second")]
    )
    append_row("benchmark", 0)
    append_row("documents", 1)
    with pytest.raises(Stopped):
        corpus_pipeline.run(spark, input_dir, work_dir)
    (next((tmp_path / "work").iterdir()) / "second" / "attempt-half-written").mkdir(
        parents=True
    )
    assert to_sorted_tuples(
        corpus_pipeline.run(spark, input_dir, work_dir), "doc_id"
    ) == [(1,)]
    assert calls == ["first", "second", "second"]
    append_row("documents", 2)
    assert to_sorted_tuples(
        corpus_pipeline.run(spark, input_dir, work_dir), "doc_id"
    ) == [(1,), (2,)]


def test_pii_redaction_updates_n_chars(spark, corpus_dir):
    docs_df = documents(spark, [(1, "to someone@mail.test")]).withColumn(
        "n_chars", lit(20)
    )
    redacted_df = corpus_pipeline.hide_personal_data(spark, docs_df, corpus_dir)
    assert to_sorted_tuples(redacted_df, "text", "n_chars") == [("to [EMAIL]", 10)]
