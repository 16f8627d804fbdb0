"""Tests for the quality classifier against held-out labels and a NumPy reference."""

import math
import zlib

import numpy as np
import pytest
from pyspark.sql.functions import expr

from listinglake.llm.corpus import read_corpus_table
from listinglake.llm.quality import (
    MIN_VARIANCE,
    STATISTICS,
    document_statistics,
    fit_quality_model,
)
from listinglake.llm.queries import document_quality
from tests.llm.corpora import make_documents_df, make_edge_case_rows
from tests.support.frames import assert_same_rows, collect_dicts, stored


@pytest.mark.parametrize("size", ["data_dir", "large_dir"])
def test_held_out_recall_is_high_for_both_classes(spark, request, size):
    corpus_dir = request.getfixturevalue(size)
    results_by_doc = {
        row["doc_id"]: row for row in collect_dicts(document_quality(spark, corpus_dir))
    }
    assert len(results_by_doc) == read_corpus_table(spark, corpus_dir).count()
    for doc_id, row in results_by_doc.items():
        assert row["held_out"] == (zlib.crc32(b"%d" % doc_id) % 5 == 0)
        assert 0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.3)
    held_out = [
        row
        for row in stored(corpus_dir, "labels")
        if results_by_doc[row["doc_id"]]["held_out"]
    ]
    for label in (0, 1):
        predictions = [
            results_by_doc[r["doc_id"]]["predicted"]
            for r in held_out
            if r["quality"] == label
        ]
        assert predictions.count(label) >= 0.9 * len(predictions)


def test_held_out_labels_do_not_leak_into_training(spark, tiny_dir, tmp_path):
    corrupted_label = expr("if(crc32(string(doc_id)) % 5 = 0, 1 - quality, quality)")
    labels_df = read_corpus_table(spark, tiny_dir, "labels").withColumn(
        "quality", corrupted_label
    )
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    read_corpus_table(spark, tiny_dir).write.parquet(f"{tmp_path}/documents.parquet")
    assert_same_rows(
        document_quality(spark, tmp_path),
        collect_dicts(document_quality(spark, tiny_dir)),
    )


def test_scores_match_gaussian_posterior_when_classes_differ_only_in_variance(spark):
    labels = np.arange(600) % 3 > 0
    stddev = np.where(labels, 1, 3)[:, None]
    features = np.random.default_rng(0).normal(size=(600, len(STATISTICS))) * stddev
    rows = list(zip(labels.astype(int).tolist(), features.tolist(), strict=True))
    training_df = spark.createDataFrame(rows, "quality int, statistics array<double>")
    model = fit_quality_model(training_df, pooling=0.2, shrinkage=0.1)
    scores = np.array(
        [row[0] for row in training_df.select(model.score("statistics")).collect()]
    )

    samples_by_class = features[~labels], features[labels]
    pooled_cov = sum(
        np.cov(samples.T, bias=True) * len(samples) for samples in samples_by_class
    ) / len(features)

    def compute_weighted_density(samples):
        covariance = 0.9 * (0.8 * np.cov(samples.T, bias=True) + 0.2 * pooled_cov)
        covariance += np.diag(0.1 * np.diag(pooled_cov) + MIN_VARIANCE)
        centered = features - samples.mean(axis=0)
        mahalanobis_sq = (centered @ np.linalg.inv(covariance) * centered).sum(axis=1)
        return (
            len(samples)
            * np.exp(-mahalanobis_sq / 2)
            / math.sqrt(np.linalg.det(covariance))
        )

    negative_density, positive_density = map(compute_weighted_density, samples_by_class)
    assert scores == pytest.approx(
        positive_density / (positive_density + negative_density)
    )
    assert ((scores > 0.5) == labels).mean() > 0.95


@pytest.mark.parametrize(
    ("label", "constant"),
    [("nullif(pmod(doc_id, 4), 3)", None), ("1", 19 / 20), ("NULL", 0.5)],
)
def test_scores_edge_case_rows_with_two_one_or_zero_classes(spark, label, constant):
    columns = {
        "statistics": document_statistics("text"),
        "quality": expr(f"int({label})"),
    }
    docs_df = make_documents_df(spark, make_edge_case_rows()).withColumns(columns)
    scored = collect_dicts(
        docs_df.select(
            "text", fit_quality_model(docs_df).score("statistics").alias("score")
        )
    )
    assert len(scored) == len(make_edge_case_rows()) and all(
        0 <= row["score"] <= 1 for row in scored
    )
    score_by_text = {row["text"]: row["score"] for row in scored}
    assert score_by_text[None] == pytest.approx(score_by_text[""])
    assert constant is None or set(score_by_text.values()) == {constant}


def test_empty_input(spark):
    docs_df = make_documents_df(spark, []).select(
        document_statistics("text").alias("statistics"), "doc_id"
    )
    assert docs_df.select(
        fit_quality_model(docs_df, label_col="doc_id").score("statistics")
    ).isEmpty()
