import numpy as np
import pytest

from meterhouse.llm import queries
from meterhouse.llm.gru import PAD_TOKEN_ID, Network, TrainingConfig
from meterhouse.llm.language import (
    fit_language_model,
    identify_language,
    language_spans,
)
from tests.llm.support import make_random_text, read_stored_rows, table
from tests.support import collect_tuples


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = Network.random(3, 2, rng, np.float64)
    tokens = np.array([[0, 1, 2, 1, 0], [2, 2, 0, PAD_TOKEN_ID, PAD_TOKEN_ID]]).T
    targets = rng.integers(2, size=(5, 2))

    def loss() -> float:
        return -np.log(
            network.label(tokens)[targets, *np.indices(targets.shape)][
                tokens != PAD_TOKEN_ID
            ]
        ).mean()

    for weights, gradient in zip(
        network, network.gradients(tokens, targets), strict=True
    ):
        delta = rng.normal(0, 1e-6, weights.shape)
        weights += delta
        loss_plus = loss()
        weights -= 2 * delta
        assert loss_plus - loss() == pytest.approx(
            2 * (gradient * delta).sum(), rel=1e-5
        )
        weights += delta


def test_network_is_bidirectional_and_ignores_padding():
    network = Network.random(4, 3, np.random.default_rng(1))
    baseline, left_changed, right_changed = network.label(
        np.array([[1, 2, 3], [9, 2, 3], [1, 2, 9]]).T
    ).T
    assert not np.allclose(baseline[1], left_changed[1]) and not np.allclose(
        baseline[1], right_changed[1]
    )
    (padded,) = network.label(np.array([[1, 2, 3, PAD_TOKEN_ID, PAD_TOKEN_ID]]).T).T
    assert np.allclose(padded[:3], baseline, atol=1e-6) and not padded[3:].any()


def test_predicts_language_of_held_out_documents(spark, medium_data):
    languages = {
        doc_id: lang
        for doc_id, _, lang, *_ in read_stored_rows(medium_data, "documents")
    }
    predictions = queries.document_languages(spark, medium_data).collect()
    assert len(predictions) == len(languages) and all(
        0 <= row.score <= 1 for row in predictions
    )
    assert (
        np.mean(
            [
                row.lang_pred == languages[row.doc_id]
                for row in predictions
                if row.held_out
            ]
        )
        > 0.97
    )


def test_handles_mixed_languages_and_edge_case_rows(spark, long_text):
    # Two synthetic languages: one all lowercase, the other all uppercase.
    examples = [(seed, make_random_text(60, seed), "small") for seed in range(20)]
    examples += [
        (None, make_random_text(60, seed).upper(), "capital") for seed in range(20)
    ] * 2
    examples += [(1, None, "none"), (2, "12 34", "digits"), (3, "no language", None)]
    model = fit_language_model(
        table(spark, "documents", examples), training=TrainingConfig(steps=30)
    )
    assert model.languages == ("capital", "small")

    prefix = make_random_text(2000, 50).upper()
    expected = {
        None: "und",
        "": "und",
        "42 + 7!": "und",
        "x": "small",
        prefix: "capital",
        prefix + long_text: "small",
    }
    documents = table(spark, "documents", [(None, text) for text in [*expected, "x"]])
    predictions = [
        prediction
        for (prediction,) in collect_tuples(documents.select(identify_language(model)))
    ]
    assert [prediction["language"] for prediction in predictions] == [
        *expected.values(),
        "small",
    ]
    assert [prediction["score"] > 0.5 for prediction in predictions] == [False] * 3 + [
        True
    ] * 4

    mixed_documents = table(
        spark, "documents", [(1, "ab" * 150 + "AB" * 100), (2, None)]
    )
    ((first, second),), (null_text_spans,) = collect_tuples(
        mixed_documents.select(language_spans(model))
    )
    assert (first["language"], second["language"], null_text_spans) == (
        "small",
        "capital",
        [],
    )
    assert abs(second["start"] - 300) < 4 and first["length"] + second["length"] == 500


def test_language_is_undetermined_without_training_examples(spark, no_data):
    documents = table(spark, "documents", [(1, "some text")])
    assert documents.select(
        identify_language(fit_language_model(documents))
    ).first() == (("und", 0.0),)
    assert queries.document_languages(spark, no_data).collect() == []
