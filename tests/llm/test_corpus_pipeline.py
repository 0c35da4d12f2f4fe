import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from routeloom.sources.stages import staged
from tests.llm.samples import (
    make_documents_df,
    make_edge_case_rows,
    sentences,
    generate_words,
)
from tests.stopping import list_data_files, stopped_at


@pytest.fixture(autouse=True)
def settings_are_restored(configure):
    configure(dict.fromkeys(corpus_pipeline.SMALL_ARROW_BATCH_CONF, "64m"))


def run_stages(spark, documents_df) -> list[list]:
    """Return each stage's output rows, asserting that all but the last stage preserve column names and types."""
    stage_dfs = [documents_df]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(staged(stage(spark, stage_dfs[-1], "")))
    assert all(df.dtypes == documents_df.dtypes for df in stage_dfs[:-1])
    return [df.collect() for df in stage_dfs[1:]]


def test_each_stage_processes_previous_stage_output(spark, library_word_tokenizer):
    long_text = sentences("long", 400)
    passage = sentences("shared", 7)
    unique_text = sentences("own", 9)
    clean = [
        (
            (n, sentences(n, 12), "aa")
            if n % 2
            else (n, generate_words(n, 90, "qrstuvwxyz"), "bb")
        )
        for n in range(30)
    ]
    clean += [(30, long_text, "aa"), (31, f"{sentences('first', 9)}\n{passage}", None)]
    rejected = [
        (40, None, "aa"),
        (41, "12 34 !!", "aa"),
        (42, "совсем другой алфавит", None),
    ]
    duplicates = [(50, long_text, "aa"), (51, long_text + " Added.", "aa"), clean[3]]
    overlapping = [(60, f"{passage}\n{unique_text}", "aa"), (61, passage, "aa")]
    df = make_documents_df(spark, clean + rejected + duplicates + overlapping)
    identified, deduped, trimmed, packed = run_stages(
        spark, df.withColumn("n_chars", F.length("text").cast("long"))
    )

    assert sorted(row.doc_id for row in identified) == sorted(
        row[0] for row in clean + duplicates + overlapping
    )
    assert sorted(row[:3] for row in deduped) == clean + overlapping
    assert sorted(row[:3] for row in trimmed) == [*clean, (60, unique_text, "aa")]
    assert all(
        row.n_chars == len(row.text) and row.removed == "extra removed"
        for row in trimmed
    )
    for row in trimmed:
        n_tokens = (
            len(library_word_tokenizer.encode(row.text, add_special_tokens=False)) + 1
        )
        assert (
            sum(chunk.length for chunk in packed if chunk.doc_id == row.doc_id)
            == n_tokens
        )
    assert {chunk.doc_id for chunk in packed} == {row.doc_id for row in trimmed}


@pytest.mark.parametrize(
    ("rows", "packed_ids"),
    [(make_edge_case_rows(), {4, 5, 6, 7, 8, 20, 21, None}), ([], set())],
)
def test_all_stages_handle_edge_case_rows_and_empty_input(spark, rows, packed_ids):
    *_, packed = run_stages(spark, make_documents_df(spark, rows))
    assert {chunk.doc_id for chunk in packed} == packed_ids


def test_passage_deduplication_keeps_already_empty_documents(spark):
    documents_df = make_documents_df(spark, [(1, None), (2, ""), (None, " ")])
    assert corpus_pipeline.cut_repeated_passages(spark, documents_df, "").count() == 3


def test_stage_output_uses_small_arrow_batches(spark):
    @corpus_pipeline.in_small_batches
    def get_batch_sizes(spark, df):
        return df.mapInArrow(
            lambda batches: (
                pa.record_batch({"n": [batch.nbytes]}) for batch in batches
            ),
            "n long",
        )

    texts_df = spark.range(0, 5000, numPartitions=1).selectExpr(
        "repeat('x', 2000) AS text"
    )
    assert (
        max(row.n for row in get_batch_sizes(spark, texts_df).collect()) < 1.1 * 2**20
    )


def test_resumes_after_interruption_and_packs_most_sample_documents(
    spark, sample_dir, layout
):
    with stopped_at(corpus_pipeline, "pack_word_tokens"):
        corpus_pipeline.run(spark, sample_dir, layout.root)
    completed_files = list_data_files(layout.root)
    assert {path.parent.name for path in completed_files} == {
        name for name, _ in corpus_pipeline.STAGES[:-1]
    }

    n_packed = (
        corpus_pipeline.run(spark, sample_dir, layout.root).filter("piece = 0").count()
    )
    n_documents = spark.read.parquet(f"{sample_dir}/documents.parquet").count()
    assert 0.8 * n_documents < n_packed < n_documents
    assert completed_files < list_data_files(layout.root)
