"""End-to-end tests for the corpus pipeline, with cases targeting each stage."""

import pytest

import corpus_pipeline
from plantbook.llm import queries
from plantbook.sources.scratch import materialize_as_parquet
from tests.llm.support import documents
from tests.support import values


@pytest.fixture(scope="module")
def folder(sample_folder):
    return sample_folder("sf0.01")


@pytest.fixture(scope="module")
def survivors(spark, folder):
    result_df = corpus_pipeline.run(spark, folder)
    assert result_df.filter("n_tokens != size(ids) OR n_tokens = 0").isEmpty()
    return dict(values(result_df, "doc_id", "text"))


def test_retains_most_documents_and_deduplicates_long_texts(spark, folder, survivors):
    assert (
        0.7
        < len(survivors) / queries.read_table(spark, folder, "documents").count()
        < 0.9
    )
    long_texts = [text for text in survivors.values() if len(text) >= 50]
    assert len(set(long_texts)) == len(long_texts)


def test_each_stage_handles_its_targeted_cases(spark, folder, survivors):
    texts = values(queries.read_table(spark, folder, "documents"), "doc_id", "text")
    text_a, text_b, text_c = [
        text
        for doc_id, text in texts
        if survivors.get(doc_id) == text and len(text) > 2_000
    ][:3]
    benchmark_text = values(queries.read_table(spark, folder, "benchmark"), "text")[0]
    # Synthetic text, deliberately corrupted for this test.
    corrupted_text = text_b.upper().replace(" ", "!! ")
    rows = [
        (1, text_a),
        (2, corrupted_text),
        (3, None),
        (4, ""),
        (None, text_c),
        (5, text_a),
        (6, text_a.replace(" ", "  ", 1)),
    ]
    rows += [(7, f"{text_b}§{text_a[300:900]}"), (8, f"{text_c} {benchmark_text}")]

    docs_df = documents(spark, rows).selectExpr("*", "bigint(length(text)) AS n_chars")
    input_dtypes = docs_df.dtypes
    doc_ids_by_stage = []
    for name, stage in corpus_pipeline.STAGES:
        assert (
            docs_df.dtypes == input_dtypes
            and docs_df.filter("n_chars != length(text)").isEmpty()
        )
        docs_df = materialize_as_parquet(stage(spark, docs_df, folder), name)
        doc_ids_by_stage.append(values(docs_df, "doc_id"))
    assert doc_ids_by_stage == [
        [1, 5, 6, 7, 8, None],
        [1, 7, 8],
        [1, 7, 8],
        [1, 7],
        [1, 7],
    ]
    assert values(docs_df, "doc_id", "text") == [(1, text_a), (7, f"{text_b}§")]


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_empty_null_and_duplicate_input(
    spark, folder, survivors, name, stage
):
    empty_result_df = stage(spark, documents(spark, []), folder)
    assert empty_result_df.count() == 0
    assert (
        name == "bpe_encoding" or empty_result_df.dtypes == documents(spark, []).dtypes
    )
    text = max(survivors.values(), key=len)
    retained_ids = values(
        stage(spark, documents(spark, [(1, None), (2, text), (2, text)]), folder),
        "doc_id",
    )
    assert retained_ids == {
        "quality_classifier": [2, 2],
        "simhash_near_dedup": [1, 2],
    }.get(name, [1, 2, 2])
