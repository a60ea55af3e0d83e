"""Tests for the compression-based quality classifier on holdout labels and edge cases."""

import zlib

import numpy as np
import pytest

from plantbook.llm import queries
from plantbook.llm.quality import fit_classifier, fit_isotonic_curve, score_quality
from tests.llm.support import documents, prose, table
from tests.support import records, values


def shouting(seed: int, words: int) -> str:
    # Synthetic text, deliberately corrupted to be low quality.
    return prose(seed, words).upper().replace(" ", "!!! ")


def make_labelled_documents(spark, count: int):
    rows = [
        (doc_id, (prose if doc_id % 3 else shouting)(doc_id, 150))
        for doc_id in range(count)
    ]
    labels = [(doc_id, int(doc_id % 3 > 0)) for doc_id in range(count)]
    return documents(spark, rows), table(spark, "doc_id bigint, label int", labels)


def test_holdout_predictions_are_accurate_and_calibrated(spark, sample_folder):
    folder = sample_folder("sf0.1")
    scored = records(queries.quality_scores(spark, folder))
    labels = dict(
        values(queries.read_table(spark, folder, "labels"), "doc_id", "quality")
    )

    assert len(scored) == queries.read_table(spark, folder, "documents").count()
    assert all(
        row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 4 == 2)
        for row in scored
    )
    assert all(
        0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.7)
        for row in scored
    )
    holdout = [
        (row["score"], labels[row["doc_id"]])
        for row in scored
        if row["held_out"] and row["doc_id"] in labels
    ]
    y_score, y_true = np.transpose(holdout)
    assert (y_score[y_true == 1] >= 0.7).mean() > 0.98
    assert (y_score[y_true == 0] < 0.7).mean() > 0.95
    assert np.mean((y_score - y_true) ** 2) < 0.015


def test_holdout_labels_do_not_affect_scores(spark, sample_folder, tmp_path):
    folder = sample_folder("sf0.001")
    queries.read_table(spark, folder, "documents").repartition(5).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    flip_holdout_expr = (
        f"if({queries.HOLDOUT_PREDICATE}, 1 - quality, quality) AS quality"
    )
    labels_df = queries.read_table(spark, folder, "labels").selectExpr(
        "doc_id", flip_holdout_expr
    )
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    assert values(queries.quality_scores(spark, str(tmp_path))) == values(
        queries.quality_scores(spark, folder)
    )


def test_scoring_handles_edge_cases_and_does_not_truncate_long_texts(spark):
    classifier = fit_classifier(*make_labelled_documents(spark, 120))
    good_text = prose(500, 200)
    bad_text_with_good_prefix = prose(501, 2_000) + shouting(502, 100_000)
    rows = [
        (1, None),
        (2, ""),
        (3, good_text),
        (3, good_text),
        (None, good_text),
        (4, bad_text_with_good_prefix),
    ]
    scored_df = score_quality(documents(spark, rows), classifier)
    assert values(scored_df, "doc_id", "predicted") == [
        (1, 0),
        (2, 0),
        (3, 1),
        (3, 1),
        (4, 0),
        (None, 1),
    ]
    assert values(scored_df.filter("doc_id < 3"), "score") == [0, 0]
    assert score_quality(documents(spark, []), classifier).count() == 0


def test_classifier_separates_classes_with_small_sample_limits(spark):
    classifier = fit_classifier(
        *make_labelled_documents(spark, 300), sample_rows=200, sample_bytes=50_000
    )
    good_score, bad_score = classifier.scores(
        [prose(900, 200).encode(), shouting(901, 200).encode()]
    )
    assert bad_score < 0.1 < 0.9 < good_score


@pytest.mark.parametrize(
    ("labels", "predicted"), [([], 1), ([None, 7], 1), ([1], 1), ([0, 0], 0)]
)
def test_scores_are_constant_when_a_class_is_missing(spark, labels, predicted):
    corpus_df = documents(spark, [(0, "One."), (1, prose(1, 90)), (2, shouting(2, 90))])
    classifier = fit_classifier(
        corpus_df, table(spark, "doc_id bigint, label int", list(enumerate(labels)))
    )
    assert values(
        score_quality(corpus_df, classifier).drop("doc_id").distinct(), "predicted"
    ) == [predicted]


def test_isotonic_calibration_pools_adjacent_violators():
    margins, rates = fit_isotonic_curve(
        np.array([1.0, 2, 3, 4, 5, 5]), np.array([0, 1, 0, 1, 1, 1], bool)
    )
    assert margins == pytest.approx([1, 1, 2, 3, 4, 5])
    assert rates == pytest.approx([1 / 14, 1 / 14, 0.5, 0.5, 13 / 14, 13 / 14])
