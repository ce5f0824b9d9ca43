"""Tests for language identification: gradient checks, held-out accuracy and full-text inference."""

from __future__ import annotations

import zlib
from random import Random

import numpy as np
import pytest

from cagewatch.llm.gru import PADDING, ByteGru
from cagewatch.llm.language import (
    LanguageModel,
    TrainingConfig,
    fit_language_model,
    identify_languages,
    filter_by_language_score,
)
from cagewatch.llm.queries import document_languages
from tests.llm.corpus import documents, edge_case_rows, read_sample_rows, words

# Synthetic languages with disjoint alphabets.
ALPHABETS = {"aa": "abcdef", "mm": "mnopqr", "zz": "äöüßxyz"}
SHORT_TRAINING = TrainingConfig(steps=60)


def _make_labelled_rows() -> list[tuple]:
    rng = Random(1)
    return [
        (n, words(rng, 30, ALPHABETS[lang]), lang)
        for n, lang in enumerate([*ALPHABETS] * 10)
    ]


@pytest.fixture(scope="module")
def model(spark) -> LanguageModel:
    return fit_language_model(documents(spark, _make_labelled_rows()), SHORT_TRAINING)


def test_backpropagation_matches_numerical_gradient():
    rng = np.random.default_rng(0)
    network = ByteGru(
        *(param.astype(np.float64) for param in ByteGru.random(3, 2, rng))
    )
    windows = np.array([[0, 1], [2, 0], [1, PADDING], [1, PADDING]])
    labels = np.array([0, 1])

    def compute_loss() -> float:
        return -np.log(network.probabilities(windows)[:, labels, [0, 1]])[
            windows != PADDING
        ].mean()

    for weights, gradient in zip(network, network.gradients(windows, labels)):
        for _ in range(3):
            perturbation = rng.normal(0, 1e-6, weights.shape)
            weights += perturbation
            loss_plus = compute_loss()
            weights -= 2 * perturbation
            loss_minus = compute_loss()
            weights += perturbation
            expected = pytest.approx(
                (gradient * perturbation).sum(), rel=1e-5, abs=1e-14
            )
            assert (loss_plus - loss_minus) / 2 == expected


def test_byte_predictions_use_bidirectional_context_and_ignore_padding():
    network = ByteGru.random(4, 2, np.random.default_rng(0))
    windows = np.array([[1, 2, 3, PADDING], [9, 2, 3, PADDING], [1, 2, 9, PADDING]]).T
    middle_byte_probs = network.probabilities(windows)[1, 0]
    assert len(set(middle_byte_probs)) == 3
    assert network.probabilities(windows[:3])[1, 0] == pytest.approx(middle_byte_probs)


def test_held_out_accuracy_meets_threshold(spark, sample_dir):
    labels = {
        row["doc_id"]: row["lang"] for row in read_sample_rows(sample_dir, "documents")
    }
    actual = document_languages(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in actual) == sorted(labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in actual
    )
    assert all(0 <= row.score <= 1 for row in actual)
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in actual if row.held_out])
        >= 0.98
    )


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    rows = [
        (n, text, "held" if zlib.crc32(b"%d" % n) % 5 == 0 else lang)
        for n, text, lang in _make_labelled_rows()
    ]
    rows += [
        (n, "uvw " * 20, "held")
        for n in range(100, 200)
        if zlib.crc32(b"%d" % n) % 5 == 0
    ]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    actual = document_languages(spark, str(tmp_path)).collect()
    assert {row.lang_pred for row in actual} == set(ALPHABETS)


def test_prediction_uses_every_byte_of_long_text(spark, model):
    rng = Random(2)
    head = words(rng, 3_000, ALPHABETS["aa"])
    tail = words(rng, 9_000, ALPHABETS["mm"])
    result_df = identify_languages(documents(spark, [(1, head + tail)]), model)
    row = result_df.withColumn("labels", model.label_bytes("text")).first()
    assert row.lang_pred == "mm"
    assert row.probabilities == pytest.approx([0.25, 0.75, 0], abs=0.02)
    assert np.mean(np.array(row.labels) == [0] * len(head) + [1] * len(tail)) > 0.99


def test_training_is_independent_of_partitioning_and_invalid_rows(spark, model):
    invalid_rows = [(90, None, "qq"), (91, "12 + 3", "qq"), (92, "abc", None)]
    retrained = fit_language_model(
        documents(spark, invalid_rows + _make_labelled_rows()).repartition(5),
        SHORT_TRAINING,
    )
    assert retrained.languages == model.languages
    assert all(map(np.array_equal, retrained.network, model.network))


def test_learns_minority_language_when_majority_is_downsampled(spark):
    rng = Random(4)
    majority_rows = [
        (100 + n, words(rng, 30, ALPHABETS["aa"]), "aa") for n in range(3_000)
    ]
    docs_df = documents(spark, majority_rows + _make_labelled_rows()[1:2])
    model = fit_language_model(
        docs_df, TrainingConfig(documents_per_language=5, steps=60)
    )
    assert identify_languages(docs_df, model).filter("lang_pred != lang").isEmpty()


def test_returns_predictions_for_all_edge_case_rows(odd_docs, model):
    actual = (
        identify_languages(odd_docs, model)
        .select("doc_id", "lang_pred", "score")
        .collect()
    )
    assert len(actual) == len(edge_case_rows())
    assert [
        tuple(row) for row in actual if row.lang_pred not in ALPHABETS or not row.score
    ] == [(doc_id, "und", 0) for doc_id, _, _ in actual if doc_id in (1, 2, 3)]


def test_filters_out_mixed_language_and_non_alphabetic_texts(spark, model):
    mixed_text = " ".join(
        words(Random(3), 50, alphabet) for alphabet in ALPHABETS.values()
    )
    docs_df = documents(
        spark, [(1, "abc fed cab"), (2, mixed_text), (3, "12 + 3"), (4, None)]
    )
    assert [
        row.doc_id for row in filter_by_language_score(docs_df, model).collect()
    ] == [1]


def test_untrained_model_predicts_undetermined(spark):
    untrained = fit_language_model(documents(spark, []))
    docs_df = documents(spark, [(1, "abc"), (2, "123")])
    assert {
        row.lang_pred for row in identify_languages(docs_df, untrained).collect()
    } == {"und"}
    assert [
        row.doc_id for row in filter_by_language_score(docs_df, untrained).collect()
    ] == [1]
    assert identify_languages(documents(spark, []), untrained).collect() == []
