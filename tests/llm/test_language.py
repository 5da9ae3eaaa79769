import random

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.llm.corpora import random_text, table
from tests.support import index_by_key, to_records
from tillquant.llm import gru
from tillquant.llm.language import fit_language_model, identify_languages

LABELLED_SCHEMA = "text string, lang string"


def text(rng: random.Random, language: str, n_words: int = 30) -> str:
    """Generate text in a synthetic language. Two of the languages share an alphabet and differ only in letter order."""
    if language == "greek":
        return random_text(rng, n_words, "αβγδεζηθ")
    letters = "abcdefgh" * 2 if language == "rising" else "hgfedcba" * 2
    return " ".join(
        letters[start : start + 5] for start in rng.choices(range(8), k=n_words)
    )


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(16)
    rows = [
        (text(rng, language), language)
        for language in ["rising"] * 90 + ["falling", "greek"] * 20
    ]
    edge_cases = [
        (None, "none"),
        ("", "none"),
        ("12 34", "none"),
        ("unlabelled", None),
        *[rows[0]] * 200,
    ]
    return fit_language_model(
        table(spark, rows + edge_cases, LABELLED_SCHEMA), steps=150
    )


def test_classifies_unseen_texts_by_byte_sequence(spark, model):
    rng = random.Random(17)
    rows = [
        (text(rng, language, n_words), language)
        for language in model.languages
        for n_words in range(4, 90, 3)
    ]
    predictions = to_records(
        identify_languages(table(spark, rows, LABELLED_SCHEMA), model)
    )
    assert model.languages == ("falling", "greek", "rising")
    assert all(
        row["language"]["code"] == row["lang"] and 0.5 < row["language"]["score"] <= 1
        for row in predictions
    )


def test_probabilities_are_pooled_over_full_text(spark, model):
    rng = random.Random(18)
    mixed_text = f"{text(rng, 'rising', 50_000)} {text(rng, 'falling', 150_000)}"
    (row,) = to_records(identify_languages(table(spark, [(1, mixed_text)]), model))
    assert row["language"]["probabilities"] == pytest.approx([0.75, 0, 0.25], abs=0.03)


def test_preserves_edge_case_rows_and_marks_texts_without_letters_undetermined(
    spark, model
):
    input_df = table(
        spark, [(1, None), (2, ""), (3, "12 + 34 😀"), (None, "αβγ"), (None, "αβγ")]
    )
    predictions = to_records(
        identify_languages(input_df.withColumn("language", lit("old")), model)
    )
    assert sorted(row["language"]["code"] for row in predictions) == [
        "greek",
        "greek",
        "und",
        "und",
        "und",
    ]
    assert all(
        (row["language"]["score"] == 0) == (row["doc_id"] is not None)
        for row in predictions
    )
    assert to_records(identify_languages(table(spark, []), model)) == []


def test_model_trained_on_empty_input_predicts_undetermined(spark):
    predictions_df = identify_languages(
        table(spark, [(1, "words")]),
        fit_language_model(table(spark, [], LABELLED_SCHEMA)),
    )
    assert index_by_key(predictions_df, "doc_id")[1]["language"] == {
        "code": "und",
        "score": 0.0,
        "probabilities": [],
    }


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(19)
    weights = {
        name: values.astype(np.float64)
        for name, values in gru.init_weights(3, 2, rng).items()
    }
    symbols = rng.integers(0, 3, (6, 4))
    labels = np.array([0, 1, 1, 0])
    symbols[4:, 0] = gru.PADDING
    _, gradients = gru.loss_and_gradients(weights, symbols, labels)
    for name, values in weights.items():
        step = rng.normal(0, 1e-6, values.shape)
        loss_plus, loss_minus = (
            gru.loss_and_gradients(weights | {name: values + s}, symbols, labels)[0]
            for s in (step, -step)
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (gradients[name] * step).sum(), rel=1e-4
        )


def test_padding_does_not_affect_predictions():
    weights = gru.init_weights(4, 3, np.random.default_rng(20))
    symbols = np.array([[*b"words", *[gru.PADDING] * 9]]).T
    assert gru.predict_position_probabilities(weights, symbols)[:, :5] == pytest.approx(
        gru.predict_position_probabilities(weights, symbols[:5])
    )
