"""Language identification with a byte-level bidirectional GRU.

The network has a fixed size and is trained on a bounded sample. Inference needs no shuffle: each
task classifies every byte of its texts and averages the probabilities per document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, functions as F

from cagewatch.llm.arrays import expand_ranges, flatten_binary_array, build_list_array
from cagewatch.llm.gru import PADDING, ByteGru, build_padded_windows
from cagewatch.llm.texts import map_texts, to_valid_utf8
from cagewatch.operators.ranking import top_per_key

UNDETERMINED = "und"

_LETTER_PATTERN = r"\p{L}"
# Each text is split evenly into windows of at most this many bytes, which are scored in batches.
_WINDOW_BYTES = 256
_WINDOWS_PER_BATCH = 512


@dataclass(frozen=True)
class TrainingConfig:
    """Sampling limits and hyperparameters for training.

    The sample has one passage of at most ``passage_chars`` characters from each of at most
    ``documents_per_language`` documents per language, and at most ``max_documents`` in total.
    """

    documents_per_language: int = 1000
    max_documents: int = 50_000
    passage_chars: int = 512
    units: int = 8
    steps: int = 200
    batch_windows: int = 64
    window_bytes: int = 48
    learning_rate: float = 0.04
    seed: int = 0


@dataclass(frozen=True)
class LanguageModel:
    """A trained network and the language label of each output class."""

    languages: tuple[str, ...]
    network: ByteGru

    def predict(self, text: Column | str) -> Column:
        """Return a struct of ``lang_pred``, its ``score`` and the ``probabilities`` of `languages`.

        Probabilities are averaged over all bytes of the text, and ties resolve to the first
        language. The result is ``und`` with all probabilities 0 if the text is null or has no
        letters, or if the model has no languages.
        """
        result_type = "lang_pred string, score double, probabilities array<double>"
        return map_texts(text, self._pooled_predictions, result_type)

    def label_bytes(self, text: Column | str) -> Column:
        """Label each UTF-8 byte with its most likely index into `languages`, or -1 if none."""
        return map_texts(text, self._byte_labels, "array<int>")

    def _pooled_predictions(self, texts: pa.Array) -> pa.Array:
        data, offsets = flatten_binary_array(texts)
        num_classes = len(self.languages)
        pooled = np.zeros((len(texts), num_classes))
        for text_indices, _, is_byte, probabilities in self._windows(data, offsets):
            np.add.at(
                pooled, text_indices, (probabilities * is_byte[:, None]).sum(axis=0).T
            )
        has_letter = np.asarray(
            pc.match_substring_regex(texts.cast(pa.large_string()), _LETTER_PATTERN)
        )
        pooled[~has_letter] = 0
        pooled[has_letter] /= pooled[has_letter].sum(axis=1, keepdims=True)
        scores = np.column_stack([np.zeros(len(texts)), pooled])
        columns = {
            "lang_pred": pa.array([UNDETERMINED, *self.languages]).take(
                scores.argmax(axis=1)
            ),
            "score": pa.array(scores.max(axis=1)),
            "probabilities": build_list_array(
                pooled.ravel(), np.arange(len(texts) + 1) * num_classes
            ),
        }
        return pa.record_batch(columns).to_struct_array()

    def _byte_labels(self, texts: pa.Array) -> pa.Array:
        data, offsets = flatten_binary_array(texts)
        labels = np.full(len(data), -1, np.int32)
        for _, starts, is_byte, probabilities in self._windows(data, offsets):
            position, window = np.nonzero(is_byte)
            labels[starts[window] + position] = probabilities.argmax(axis=1)[is_byte]
        return build_list_array(labels, offsets)

    def _windows(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield text indices, starts, masks and probabilities for window batches over all bytes."""
        if not self.languages:
            return
        lengths = np.diff(offsets)
        window_counts = -(-lengths // _WINDOW_BYTES)
        text_indices, window_indices = expand_ranges(
            np.zeros_like(window_counts), window_counts
        )
        begin, end = (
            lengths[text_indices] * i // window_counts[text_indices]
            for i in (window_indices, window_indices + 1)
        )
        starts = offsets[text_indices] + begin
        sizes = end - begin
        size_order = np.argsort(sizes, kind="stable")
        for batch_start in range(0, len(size_order), _WINDOWS_PER_BATCH):
            batch = size_order[batch_start : batch_start + _WINDOWS_PER_BATCH]
            windows = build_padded_windows(data, starts[batch], sizes[batch])
            probabilities = self.network.probabilities(windows)
            yield text_indices[batch], starts[batch], windows != PADDING, probabilities


def fit_language_model(
    labelled_docs: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Train a model to predict ``lang`` from ``text``, on a sample bounded by ``config``.

    Rows with a null language or no letters are ignored. Training is deterministic for the same
    input rows, regardless of partitioning.
    """
    sample = _sample_training_passages(labelled_docs, config).toArrow()
    languages, first_indices, counts = np.unique(
        np.asarray(sample["lang"]), return_index=True, return_counts=True
    )
    data, offsets = flatten_binary_array(sample["passage"].combine_chunks())
    rng = np.random.default_rng(config.seed)

    def iter_balanced_batches() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        while len(languages):
            labels = rng.integers(len(languages), size=config.batch_windows)
            passage_indices = first_indices[labels] + rng.integers(counts[labels])
            sizes = np.minimum(
                offsets[passage_indices + 1] - offsets[passage_indices],
                config.window_bytes,
            )
            starts = rng.integers(
                offsets[passage_indices], offsets[passage_indices + 1] - sizes + 1
            )
            yield build_padded_windows(data, starts, sizes), labels

    network = ByteGru.random(config.units, len(languages), rng)
    learning_rates = np.linspace(config.learning_rate, 0, config.steps, endpoint=False)
    network.train(iter_balanced_batches(), learning_rates.tolist())
    return LanguageModel(tuple(languages), network)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the ``lang_pred``, ``score`` and ``probabilities`` columns from `LanguageModel.predict`.

    Only ``text`` is read. All rows are preserved, including duplicates, and existing columns with
    these names are replaced.
    """
    prediction = model.predict("text")
    return docs.withColumns(
        {c: prediction[c] for c in ("lang_pred", "score", "probabilities")}
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Keep rows whose most likely language has a probability of at least ``min_score``.

    Texts that are null or have no letters are always dropped. If the model has no languages, only
    those are dropped.
    """
    if not model.languages:
        return docs.filter(to_valid_utf8().rlike(_LETTER_PATTERN))
    score = model.predict("text")["score"]
    return docs.filter((score > 0) & (score >= min_score))


def _sample_training_passages(
    labelled_docs: DataFrame, config: TrainingConfig
) -> DataFrame:
    """Sample passages at random offsets from random documents, sorted by ``lang``.

    Each language is downsampled during the scan to about twice its document limit, which bounds the
    rows its ranking task handles even when the language distribution is skewed.
    """
    labelled_docs = labelled_docs.select(
        "doc_id", "text", F.col("lang").cast("string")
    ).dropna(subset="lang")
    language_counts = (
        labelled_docs.groupBy("lang")
        .count()
        .orderBy("lang")
        .limit(config.max_documents)
    )
    sample_hash = F.shiftrightunsigned(
        F.xxhash64(F.lit(config.seed), "doc_id", "text"), 1
    )
    num_offsets = F.greatest(F.length("text") - config.passage_chars, F.lit(0)) + 1
    passage = F.substring(
        "text", (sample_hash % num_offsets + 1).cast("int"), config.passage_chars
    )
    passages = (
        labelled_docs.join(F.broadcast(language_counts), "lang")
        .filter(
            sample_hash / 2.0**63 * F.col("count")
            <= 2 * config.documents_per_language + 20
        )
        .select(
            "lang", to_valid_utf8(passage).alias("passage"), sample_hash.alias("draw")
        )
        .filter(F.col("passage").rlike(_LETTER_PATTERN))
    )
    return (
        top_per_key(
            passages, ["lang"], ["draw"], config.documents_per_language, "place"
        )
        .orderBy("place", "lang")
        .limit(config.max_documents)
        .orderBy("lang", "place")
        .select("lang", "passage")
    )
