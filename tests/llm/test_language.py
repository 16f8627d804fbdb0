"""Tests for language identification on held-out documents and unidentifiable text."""

import zlib

import pytest
from pyspark.sql.functions import expr

from listinglake.llm.corpus import read_corpus_table
from listinglake.llm.language import LanguageModel, fit_language_model
from listinglake.llm.queries import document_languages
from tests.llm.corpora import make_documents_df, make_edge_case_rows
from tests.support.frames import collect_dicts, stored


@pytest.fixture(scope="module")
def model(spark, data_dir):
    return fit_language_model(read_corpus_table(spark, data_dir))


def predict_languages(spark, model, texts):
    predictions_df = make_documents_df(spark, list(enumerate(texts))).select(
        "doc_id", model.identify("text").alias("v")
    )
    return [
        row["v"]
        for row in sorted(collect_dicts(predictions_df), key=lambda row: row["doc_id"])
    ]


@pytest.mark.parametrize("size", ["tiny_dir", "data_dir"])
def test_held_out_documents_have_high_accuracy_and_low_rejection_rate(
    spark, request, size
):
    corpus_dir = request.getfixturevalue(size)
    labels = {row["doc_id"]: row["lang"] for row in stored(corpus_dir, "documents")}
    predictions = collect_dicts(document_languages(spark, corpus_dir))
    assert sorted(row["doc_id"] for row in predictions) == sorted(labels)
    assert all(
        r["held_out"] == (zlib.crc32(b"%d" % r["doc_id"]) % 3 == 1) for r in predictions
    )
    assert all(0 <= row["score"] <= 1 for row in predictions)
    held_out = [row for row in predictions if row["held_out"]]
    assert sum(
        row["lang_pred"] == labels[row["doc_id"]] for row in held_out
    ) >= 0.97 * len(held_out)
    assert sum(row["rejected"] for row in held_out) <= 0.03 * len(held_out)


def test_held_out_labels_do_not_leak_into_training(spark, tiny_dir, tmp_path):
    corrupted_label = expr("if(crc32(string(doc_id)) % 3 = 1, 'xx', lang)")
    docs_df = read_corpus_table(spark, tiny_dir).withColumn("lang", corrupted_label)
    docs_df.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    baseline_df = document_languages(spark, tiny_dir)
    assert document_languages(spark, tmp_path).exceptAll(baseline_df).isEmpty()


def test_rejects_unknown_language(spark, model):
    texts = [
        "Это совсем другой язык, которого модель никогда не видела.",
        "これは日本語の文章です。",
    ]
    assert all(
        pred["rejected"] and pred["lang"] != "und"
        for pred in predict_languages(spark, model, texts)
    )


def test_prediction_uses_full_text(spark, model, data_dir):
    documents = stored(data_dir, "documents")
    german, french = (
        " ".join(row["text"] for row in documents if row["lang"] == lang)
        for lang in ("de", "fr")
    )
    assert (
        predict_languages(spark, model, [german[:60_000] + french[:200_000]])[0]["lang"]
        == "fr"
    )


def test_tie_resolves_alphabetically_and_is_rejected(spark):
    tied_model = LanguageModel(
        dict.fromkeys(["b", "a"], b" the very same words in both languages ")
    )
    assert predict_languages(spark, tied_model, ["The very same words"]) == [
        {"lang": "a", "score": 0.0, "rejected": True}
    ]


def test_fits_and_predicts_on_edge_case_rows(spark):
    docs_df = make_documents_df(spark, make_edge_case_rows()).withColumn(
        "lang", expr("nullif(doc_id % 3, 0)")
    )
    model = fit_language_model(docs_df)
    predictions = collect_dicts(
        docs_df.select("text", model.identify("text").alias("v"))
    )
    assert len(predictions) == len(make_edge_case_rows())
    for row in predictions:
        has_letter = any(map(str.isalpha, row["text"] or ""))
        assert row["v"]["lang"] in (model.dictionaries if has_letter else ["und"])


def test_model_fitted_on_empty_input_rejects_all_texts(spark):
    empty_model = fit_language_model(make_documents_df(spark, []))
    assert predict_languages(spark, empty_model, []) == []
    assert predict_languages(spark, empty_model, ["words"]) == [
        {"lang": "und", "score": 0.0, "rejected": True}
    ]


def test_training_sample_is_deduplicated_regardless_of_partitioning(spark, setting):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    rows = [(n, f"text {'abcdefghijkl'[n % 12]}") for n in range(600)]
    models = [
        fit_language_model(
            make_documents_df(spark, training_rows, partitions), sample_documents=5
        )
        for training_rows, partitions in [(rows, 4), (rows[:12], 1)]
    ]
    assert models[0] == models[1]
    assert len(set(models[0].dictionaries["clash"].split())) == 1 + 5
