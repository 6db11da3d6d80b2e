import numpy as np
import pytest
from pyspark.sql.functions import substring_index

from buycast.llm import corpus
from buycast.llm.language_id import identify_languages, train_language_model
from buycast.llm.softmax_regression import (
    Example,
    FtrlOptimizer,
    fit_temperature,
    softmax,
)
from buycast.operators.frames import create_small_dataframe
from tests.llm.corpora import EDGE_CASE_DOCS, documents, collect_sorted, normalize_docs

LABELLED_SCHEMA = "doc_id long, text string, lang string"


@pytest.fixture(scope="module")
def docs(spark, sample_shop):
    return corpus.table(spark, sample_shop, "documents")


@pytest.fixture(scope="module")
def model(docs):
    return train_language_model(docs.filter(~corpus.held_out()), max_examples=400)


def compute_accuracy_and_confidence(docs_df, model):
    predictions_df = identify_languages(docs_df, model)
    return predictions_df.selectExpr(
        "avg(int(lang_pred = row.lang))", "avg(score)"
    ).first()


def test_predicts_language_of_held_out_documents(docs, model):
    accuracy, confidence = compute_accuracy_and_confidence(
        docs.filter(corpus.held_out()), model
    )
    assert accuracy >= 0.98
    assert confidence == pytest.approx(accuracy, abs=0.02)


def test_single_word_scores_are_calibrated(docs, model):
    first_words_df = docs.filter(corpus.held_out()).withColumn(
        "text", substring_index("text", " ", 1)
    )
    accuracy, confidence = compute_accuracy_and_confidence(first_words_df, model)
    assert accuracy >= 0.8
    assert confidence == pytest.approx(accuracy, abs=0.07)


def test_model_is_independent_of_partitioning(docs, model):
    retrained = train_language_model(
        docs.filter(~corpus.held_out()).repartition(7), max_examples=400
    )
    assert np.array_equal(retrained.weights, model.weights)
    assert retrained.temperature == model.temperature


def test_only_texts_without_letters_are_undetermined(spark, model):
    rows = [
        *EDGE_CASE_DOCS,
        (1, "12 + 3 = 15 ½ …"),
        (2, "東"),
        (3, "the thing " * 200_000),
    ]
    predictions_df = identify_languages(documents(spark, rows), model)
    actual = collect_sorted(predictions_df, "row.doc_id", "lang_pred", "score")

    assert len(actual) == len(normalize_docs(rows))
    for doc_id, lang, score in actual:
        if doc_id in (1, 9001, 9002, 9003, 9004):
            assert (lang, score) == ("und", 0)
        else:
            assert lang in model.languages
            assert 0.25 <= score <= 1


@pytest.mark.parametrize(
    ("rows", "prediction"),
    [
        ([], ("und", 0)),
        ([(1, "no label", None), (2, None, "en"), (3, "42", "de")], ("und", 0)),
        ([(1, "one language", "en"), (1, "one language", "en")], ("en", 1)),
    ],
)
def test_training_handles_fewer_than_two_languages(spark, rows, prediction):
    assert (
        train_language_model(
            create_small_dataframe(spark, rows, LABELLED_SCHEMA)
        ).predict(b"word")
        == prediction
    )


def test_l1_penalty_zeroes_uninformative_features():
    rng = np.random.default_rng(0)
    examples = [
        Example(np.array([n % 3, rng.integers(3, 200)]), np.ones(2, np.float32), n % 3)
        for n in range(600)
    ]
    weights = FtrlOptimizer(l1=1.5).fit(examples, n_features=200, n_classes=3)
    assert weights[:3].argmax(axis=1).tolist() == [0, 1, 2]
    assert not weights[3:].any()
    assert FtrlOptimizer(l1=0).fit(examples, n_features=200, n_classes=3)[3:].any()


def test_calibration_recovers_true_temperature():
    rng = np.random.default_rng(1)
    logits = rng.normal(scale=5, size=(4000, 3))
    examples = [
        Example(np.arange(3), row, rng.choice(3, p=softmax(row / 4))) for row in logits
    ]
    assert fit_temperature(examples, np.eye(3)) == pytest.approx(4, rel=0.1)
