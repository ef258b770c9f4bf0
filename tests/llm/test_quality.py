"""Test quality ranking against held-out labels, and the quantile threshold against rejected row counts."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from takerate.llm.frames import read_corpus
from takerate.llm.labels import in_fold
from takerate.llm.quality import (
    drop_low_quality,
    fit_ranker,
    fit_weights,
    fit_threshold,
    score_quality,
)
from takerate.llm.queries import QUALITY_FOLD, quality_scores
from tests.llm.corpus import edge_case_rows, random_text
from tests.support import assert_rows_equal, collect_sorted_rows


def test_predicts_held_out_labels_without_leakage(spark, medium_dir, tmp_path):
    labels_df = read_corpus(spark, medium_dir, "labels")
    scores_df = quality_scores(spark, medium_dir)
    pass_rates = dict(
        scores_df.filter("held_out")
        .join(labels_df, "doc_id")
        .groupBy("quality")
        .avg("predicted")
        .collect()
    )
    assert pass_rates[0] <= 0.1 and pass_rates[1] >= 0.98

    read_corpus(spark, medium_dir).write.parquet(f"{tmp_path}/documents.parquet")
    flipped_quality = F.when(in_fold(*QUALITY_FOLD), 1 - F.col("quality")).otherwise(
        F.col("quality")
    )
    labels_df.withColumn("quality", flipped_quality).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    assert_rows_equal(
        quality_scores(spark, str(tmp_path)), collect_sorted_rows(scores_df)
    )


def test_recovers_weights_from_noisy_preferences():
    rng = np.random.default_rng(1)
    true_weights = np.array([2.0, -1.0, 0.0])
    feature_diffs = rng.normal(size=(40_000, 3))
    first_wins = rng.random(len(feature_diffs)) < 1 / (
        1 + np.exp(-feature_diffs @ true_weights)
    )
    assert fit_weights(
        np.where(first_wins[:, None], feature_diffs, -feature_diffs)
    ) == pytest.approx(true_weights, abs=0.06)


def test_learns_full_ranking_from_adjacent_grade_pairs(documents, frame, rng):
    docs_df = documents(
        (doc_id, random_text(rng, 200) + "#" * 40 * (doc_id % 4))
        for doc_id in range(80)
    )
    pairs = [(doc_id, doc_id + 1) for doc_id in range(60) if doc_id % 4 < 3]
    ranker = fit_ranker(
        docs_df, frame([*pairs, (None, 1), (1, 404)], "better bigint, worse bigint")
    )
    ranked = sorted(
        docs_df.filter("doc_id >= 60")
        .select(-ranker.strength(), F.col("doc_id") % 4)
        .collect()
    )
    assert [grade for _, grade in ranked] == sorted([0, 1, 2, 3] * 5)


@pytest.mark.parametrize(
    ("share", "n_rejected"),
    [(0, 0), (0.1, 10), (0.3, 30), (0.6, 50), (1, 100), (None, 20)],
)
def test_quantile_threshold_does_not_split_ties(frame, labels, share, n_rejected):
    values = [float(min(i, 50) + 5 * (i >= 20)) for i in range(100)]
    strengths_df = frame(enumerate(values), "doc_id bigint, strength double")
    threshold = fit_threshold(
        strengths_df, labels([(3, 0), (15, 0), (30, 1), (90, 1)]), share
    )
    assert sum(value < threshold for value in values) == n_rejected


def test_scores_all_edge_case_rows_by_text(odd_documents, labels):
    labels_df = labels(
        [
            (4, 1),
            (4, 1),
            (5, 1),
            (7, 1),
            (8, 0),
            (1, 0),
            (6, None),
            (None, 0),
            (9, 0),
            (9, 1),
            (404, 0),
        ]
    )
    scored_df = score_quality(odd_documents, labels_df)
    scores = collect_sorted_rows(scored_df, "doc_id", "score")
    assert len(scores) == len(edge_case_rows()) and all(
        0 <= score <= 1 for _, score in scores
    )
    assert dict(scores)[1] == dict(scores)[2] < 0.5 < dict(scores)[4]
    filtered_df = drop_low_quality(odd_documents, labels_df)
    assert filtered_df.exceptAll(odd_documents).isEmpty()
    assert collect_sorted_rows(filtered_df, "doc_id") == collect_sorted_rows(
        scored_df.filter("score >= 0.5"), "doc_id"
    )


def test_rejects_nothing_without_both_classes(odd_documents, no_documents, labels):
    assert drop_low_quality(odd_documents, labels([(4, 0)])).count() == len(
        edge_case_rows()
    )
    assert score_quality(no_documents, labels([])).isEmpty()
