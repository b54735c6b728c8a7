"""Test the language and quality classifiers against reference formulas and held-out data."""

import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, col

from screenreach.errors import ModelError
from screenreach.llm import queries
from screenreach.llm.language_id import (
    BUCKET_BITS,
    fit_language_model,
    identify_languages,
    keep_identified,
)
from screenreach.llm.quality_classifier import (
    KnnSettings,
    embed,
    fit_quality,
    score_quality,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    create_corpus_df,
    generate_text,
    count_by_columns,
)

TRAINING_EXAMPLES = [
    ("en", "the thing, then"),
    ("en", "Other"),
    ("de", "die Tür"),
    ("de", None),
    (None, "x"),
]


def fit_language_classifier(spark, examples):
    return fit_language_model(
        spark.createDataFrame(examples, "lang string, text string").coalesce(2)
    )


def extract_char_ngrams(text: str | None) -> list[str]:
    padded = re.sub(r"[\W\d_]+", " ", f" {text.lower()} ") if text else ""
    return [padded[i : i + n] for n in (1, 2, 3) for i in range(len(padded) - n + 1)]


def test_posterior_matches_naive_bayes(spark):
    likelihoods = {}
    for language in ("de", "en"):
        counts = Counter(
            ngram
            for lang, text in TRAINING_EXAMPLES
            if lang == language
            for ngram in extract_char_ngrams(text)
        )
        total = counts.total() + 0.1 * 2**BUCKET_BITS
        likelihoods[language] = math.prod(
            (counts[ngram] + 0.1) / total for ngram in extract_char_ngrams("Tie 1, her")
        )
    predictions_df = identify_languages(
        create_corpus_df(spark, [(1, "Tie 1, her")]),
        fit_language_classifier(spark, TRAINING_EXAMPLES),
    )
    posterior = max(likelihoods.values()) / sum(likelihoods.values())
    assert predictions_df.first()[1:] == (
        max(likelihoods, key=likelihoods.get),
        pytest.approx(posterior, rel=1e-4),
    )


def test_language_is_identified_only_for_texts_with_letters(spark):
    model = fit_language_classifier(
        spark, [(lang, generate_text(0, 2000, lang)) for lang in SYLLABLES]
    )
    docs = create_corpus_df(spark, EDGE_CASE_ROWS + [(1, generate_text(1, 30, "fr"))])
    predictions = identify_languages(docs, model).collect()
    assert len(predictions) == len(EDGE_CASE_ROWS) + 1 and all(
        0 <= row.score <= 1 for row in predictions
    )
    assert {row.doc_id for row in predictions if row.lang_pred == "und"} == {
        900,
        901,
        902,
        903,
    }
    filtered_df = keep_identified(docs, model)
    assert filtered_df.columns == docs.columns
    assert count_by_columns(filtered_df, "doc_id") == Counter(
        (row.doc_id,) for row in predictions if row.score >= 0.9
    )
    assert count_by_columns(
        keep_identified(docs.filter("doc_id < 900"), model, 0.9, ["fr"]), "doc_id"
    ) == {(1,): 1}
    assert identify_languages(create_corpus_df(spark, []), model).collect() == []


def test_handles_ties_empty_training_data_and_too_many_languages(spark):
    docs = create_corpus_df(spark, [(1, "same"), (2, "42")])
    tied_model = fit_language_classifier(spark, [("b", "same"), ("a", "same")])
    assert set(count_by_columns(identify_languages(docs, tied_model))) == {
        (1, "a", 0.5),
        (2, "und", 0.0),
    }
    empty_model = fit_language_classifier(spark, [])
    assert set(count_by_columns(identify_languages(docs, empty_model))) == {
        (1, "und", 0.0),
        (2, "und", 0.0),
    }
    assert count_by_columns(keep_identified(docs, empty_model), "doc_id") == {(1,): 1}
    with pytest.raises(ModelError):
        fit_language_classifier(spark, [(str(n), "text") for n in range(300)])


def test_language_accuracy_on_held_out_data(spark, sample_dir):
    predictions_df = queries.language_predictions(spark, sample_dir).filter("held_out")
    labels_df = queries.read_documents(spark, sample_dir).select("doc_id", "lang")
    is_correct = (col("lang") == col("lang_pred")).cast("int")
    assert (
        predictions_df.join(labels_df, "doc_id").agg(avg(is_correct)).first()[0] > 0.98
    )


def create_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int").coalesce(1)


def test_scores_match_weighted_knn_vote(spark):
    rows = [
        (n, generate_text(n, 60).replace(" ", "!! ", n % 40)) for n in range(80)
    ] + EDGE_CASE_ROWS
    labels = [(n, int(n % 40 < 15)) for n in range(60)] + [
        (None, 1),
        (61, None),
        (5000, 0),
    ]
    settings = KnnSettings(dimensions=16, neighbours=5, max_examples=50)
    model = fit_quality(
        create_corpus_df(spark, rows), create_labels_df(spark, labels), settings
    )
    assert model.vectors.shape == (50, 16)

    def compute_knn_score(text):
        similarities = (
            model.vectors @ embed(model.space, pa.array([text], pa.string()))[0]
        )
        nearest = np.argsort(-similarities)[:5]
        if not similarities.any():
            return model.labels.mean()
        return np.average(model.labels[nearest], weights=similarities[nearest])

    predictions = score_quality(create_corpus_df(spark, rows), model).collect()
    assert [row.doc_id for row in predictions] == [doc_id for doc_id, _ in rows]
    assert [row.score for row in predictions] == pytest.approx(
        [compute_knn_score(text) for _, text in rows], abs=1e-8
    )


def test_includes_tied_neighbours_and_averages_duplicate_labels(spark):
    docs = create_corpus_df(spark, [(n, "the same words") for n in range(4)])
    labels_df = create_labels_df(spark, [(0, 1), (1, 0), (2, 0), (3, 0), (3, 1)])
    model = fit_quality(docs, labels_df, KnnSettings(neighbours=1))
    assert count_by_columns(score_quality(docs, model), "score") == {(0.375,): 4}


def test_quality_without_documents_or_labels(spark):
    model = fit_quality(create_corpus_df(spark, []), create_labels_df(spark, []))
    assert score_quality(create_corpus_df(spark, []), model).collect() == []
    assert count_by_columns(
        score_quality(create_corpus_df(spark, EDGE_CASE_ROWS), model), "score"
    ) == {(0.5,): len(EDGE_CASE_ROWS)}


def test_quality_accuracy_on_held_out_data(spark, sample_dir):
    predictions_df = queries.quality_scores(spark, sample_dir).filter("held_out")
    labelled_df = predictions_df.join(
        spark.read.parquet(f"{sample_dir}/labels.parquet"), "doc_id"
    )
    positive_rates = dict(labelled_df.groupBy("quality").avg("predicted").collect())
    assert positive_rates[0] < 0.1 and positive_rates[1] > 0.95
