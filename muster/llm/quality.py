"""Score document quality with a linear-chain conditional random field (CRF) over lines.

Each non-blank line is labelled good or bad. Its emission score comes from its own features and those of
the previous and next lines, and transition weights model dependencies between adjacent labels. A document's
score is the length-weighted mean of its lines' marginal probabilities of being good.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from muster.llm.arrays import (
    flatten_binary,
    splitmix64_at,
    list_array,
    flatten_lists,
    counts_to_offsets,
    run_starts,
    iter_text_chunks,
    expand_runs,
)
from muster.llm.corpus import sample_labelled_documents, select_texts
from muster.llm.fitting import minimize, sigmoid
from muster.llm.runtime import ship_package, materialize
from muster.llm.words import split_words

MAX_TRAINING_CHAINS = 4000
# During training only, long documents are split into chains of at most this many lines.
_MAX_CHAIN_LINES = 32
_L2_PENALTY = 2.0

_CHARACTER_CLASSES = (
    "abcdefghijklmnopqrstuvwxyz",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "0123456789",
    " \t\r",
    ".,;:'\"()-?",
    "!#$%&*+/<=>@[\\]^_`{|}~",
)
_LOWER, _UPPER, _DIGIT, _SPACE, _PUNCTUATION, _SYMBOL, _OTHER = range(7)
_BYTE_TO_CLASS = np.array(
    [
        next(
            (
                class_id
                for class_id, chars in enumerate(_CHARACTER_CLASSES)
                if chr(byte) in chars
            ),
            _OTHER,
        )
        for byte in range(256)
    ],
    np.uint8,
)
_NUM_FEATURES = 18


@dataclass(frozen=True)
class _Lines:
    """The non-blank lines of a batch of texts. Text ``i`` spans lines ``bounds[i]:bounds[i + 1]``."""

    features: np.ndarray
    lengths: np.ndarray
    numbers: np.ndarray
    bounds: np.ndarray


def _extract_line_features(lines: pa.Array) -> np.ndarray:
    """Compute language-agnostic features: character class ratios, word repetition, lengths and sentence markers."""
    data, offsets = flatten_binary(lines)
    num_lines = len(lines)
    byte_lengths = np.diff(offsets)
    char_classes = _BYTE_TO_CLASS.take(data)
    bin_idx = (
        np.repeat(np.arange(num_lines) * (_OTHER + 1), byte_lengths) + char_classes
    )
    class_counts = np.bincount(bin_idx, minlength=num_lines * (_OTHER + 1)).reshape(
        num_lines, _OTHER + 1
    )

    words = split_words(lines)
    line_idx = words.rows
    word_counts = np.maximum(words.counts, 1)
    word_keys = splitmix64_at(words.hashes(), line_idx)
    order = np.argsort(word_keys)
    distinct_counts = np.bincount(
        line_idx[order[run_starts(word_keys[order])]], minlength=num_lines
    )
    run_counts = np.bincount(line_idx[run_starts(word_keys)], minlength=num_lines)
    ratios = np.column_stack(
        [
            class_counts[:, _UPPER]
            / np.maximum(class_counts[:, _LOWER] + class_counts[:, _UPPER], 1),
            class_counts[:, [_DIGIT, _PUNCTUATION, _SYMBOL]] / byte_lengths[:, None],
            (words.counts - run_counts) / word_counts,
        ]
    )
    return np.column_stack(
        [
            ratios,
            np.sqrt(ratios),
            class_counts[:, _SPACE] / byte_lengths,
            (words.counts - distinct_counts) / word_counts,
            np.bincount(line_idx, words.lengths <= 3, num_lines) / word_counts,
            np.minimum(class_counts[:, _SYMBOL] / word_counts, 1.0),
            np.log1p(byte_lengths) / 8,
            1 / np.sqrt(word_counts),
            char_classes[offsets[:-1]] == _UPPER,
            char_classes[offsets[1:] - 1] == _PUNCTUATION,
        ]
    )


def _parse_lines(texts: pa.Array) -> _Lines:
    lines_per_text = pc.split_pattern(texts, "\n")
    doc_idx, line_numbers = expand_runs(pc.list_value_length(lines_per_text).to_numpy())
    trimmed = pc.utf8_trim_whitespace(lines_per_text.flatten())
    lengths = pc.utf8_length(trimmed).to_numpy()
    non_blank = np.flatnonzero(lengths)
    bounds = counts_to_offsets(np.bincount(doc_idx[non_blank], minlength=len(texts)))
    return _Lines(
        _extract_line_features(trimmed.take(non_blank)),
        lengths[non_blank],
        line_numbers[non_blank],
        bounds,
    )


def _add_context_features(features: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Concatenate the features and bias term of the current, previous and next line, zero-padded at chain ends."""
    current = np.column_stack([features, np.ones(len(features))])
    previous = np.roll(current, 1, axis=0)
    following = np.roll(current, -1, axis=0)
    non_empty = np.diff(bounds) > 0
    previous[bounds[:-1][non_empty]] = 0
    following[bounds[1:][non_empty] - 1] = 0
    return np.hstack([current, previous, following])


def forward_backward(
    emissions: np.ndarray, bounds: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the forward and backward messages for each line, as log-odds of the "good" label.

    Adding both messages to a line's ``emissions`` score gives its marginal log-odds. ``transitions[a, b]`` is the
    weight of label ``a`` followed by ``b``. The computation is vectorized across chains, one line per step.
    """
    chain_lengths = np.diff(bounds)
    longest_first = np.argsort(-chain_lengths)
    active_counts = len(chain_lengths) - np.searchsorted(
        np.sort(chain_lengths), np.arange(1, chain_lengths.max(initial=0)), "right"
    )

    def pass_messages(
        positions: np.ndarray, direction: int, weights: np.ndarray
    ) -> np.ndarray:
        messages = np.zeros(len(emissions))
        for num_active in active_counts:
            positions = positions[:num_active]
            belief = messages[positions] + emissions[positions]
            positions = positions + direction
            log_bad, log_good = np.logaddexp(
                weights[0][:, None], belief + weights[1][:, None]
            )
            messages[positions] = log_good - log_bad
        return messages

    return pass_messages(bounds[:-1][longest_first], 1, transitions), pass_messages(
        bounds[1:][longest_first] - 1, -1, transitions.T
    )


def negative_log_likelihood(
    params: np.ndarray, features: np.ndarray, labels: np.ndarray, bounds: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the loss and its gradient for labelled, non-empty chains.

    ``params`` holds the feature weights followed by the four transition weights.
    """
    emissions = features @ params[:-4]
    transitions = params[-4:].reshape(2, 2)
    forward_messages, backward_messages = forward_backward(
        emissions, bounds, transitions
    )
    forward = forward_messages + emissions
    backward = backward_messages + emissions
    next_idx = np.delete(np.arange(len(labels)), bounds[:-1])
    prev_idx = next_idx - 1
    log_partition = np.logaddexp(
        transitions[0, 0], forward[prev_idx] + transitions[1, 0]
    ).sum()
    log_partition += np.logaddexp(0, forward[bounds[1:] - 1]).sum()
    observed_counts = np.bincount(2 * labels[prev_idx] + labels[next_idx], minlength=4)

    pair_scores = (
        params[-4:]
        + np.outer(forward[prev_idx], [0, 0, 1, 1])
        + np.outer(backward[next_idx], [0, 1, 0, 1])
    )
    pair_scores = np.exp(pair_scores - pair_scores.max(axis=1, keepdims=True))
    expected_counts = (pair_scores / pair_scores.sum(axis=1, keepdims=True)).sum(axis=0)
    gradient = np.concatenate(
        [
            (sigmoid(forward + backward_messages) - labels) @ features,
            expected_counts - observed_counts,
        ]
    )
    return log_partition - emissions @ labels - observed_counts @ params[-4:], gradient


@dataclass(frozen=True)
class QualityModel:
    """CRF weights for line and context features, and for transitions between bad (0) and good (1) labels."""

    weights: np.ndarray
    transitions: np.ndarray

    def marginals(self, lines: _Lines) -> np.ndarray:
        """Return each line's probability of being good, conditioned on all lines of its text."""
        emissions = _add_context_features(lines.features, lines.bounds) @ self.weights
        return sigmoid(
            emissions + sum(forward_backward(emissions, lines.bounds, self.transitions))
        )


def _build_training_chains(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches):
        lines = _parse_lines(chunk["text"])
        doc_idx, parts = expand_runs(-(-np.diff(lines.bounds) // _MAX_CHAIN_LINES))
        offsets = np.append(
            lines.bounds[doc_idx] + parts * _MAX_CHAIN_LINES, lines.bounds[-1]
        )
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"].take(doc_idx),
                "part": parts,
                "label": chunk["label"].take(doc_idx),
                "features": list_array(lines.features.ravel(), offsets * _NUM_FEATURES),
            }
        )


def fit_quality(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_chains: int = MAX_TRAINING_CHAINS,
) -> QualityModel:
    """Fit a model on documents whose ``label_col`` is 1 (good) or 0 (bad). Lines inherit their document's label.

    Only the features of at most ``max_chains`` chains of up to 32 lines each are collected to the driver. Null
    labels are ignored. With no training examples, the model predicts 0.5 for every line.
    """
    ship_package(documents.sparkSession)
    chains = (
        sample_labelled_documents(documents, labels, label_col, max_chains)
        .withColumn("text", F.make_valid_utf8("text"))
        .mapInArrow(
            _build_training_chains,
            "doc_id long, part long, label int, features array<double>",
        )
        .orderBy(F.xxhash64("doc_id", "part", "features"))
        .limit(max_chains)
    )
    table = (
        materialize(chains)
        .toArrow()
        .sort_by([("doc_id", "ascending"), ("part", "ascending")])
    )
    values, sizes = flatten_lists(table["features"])
    bounds = counts_to_offsets(sizes // _NUM_FEATURES)
    features = _add_context_features(values.reshape(-1, _NUM_FEATURES), bounds)
    line_labels = np.repeat(table["label"].to_numpy() > 0, np.diff(bounds)).astype(
        np.int64
    )

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        loss, gradient = negative_log_likelihood(params, features, line_labels, bounds)
        return loss + _L2_PENALTY / 2 * params @ params, gradient + _L2_PENALTY * params

    fitted_params = minimize(
        objective, np.zeros(features.shape[1] + 4), iterations=100, tolerance=1e-5
    )
    return QualityModel(fitted_params[:-4], fitted_params[-4:].reshape(2, 2))


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Score the quality of each document and its lines.

    Returns ``doc_id``, ``score`` (0 to 1) and ``lines``, an array of structs with ``line_no`` (0-based) and
    ``good`` (the line's probability of being good).

    Null, empty and blank texts have no lines and score 0. Each row is scored independently and in full, even if
    its ``doc_id`` is null or duplicated. Extra columns are ignored, and empty input produces empty output.
    """

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            lines = _parse_lines(chunk["text"])
            good_probs, (doc_idx, _) = model.marginals(lines), expand_runs(
                np.diff(lines.bounds)
            )
            doc_lengths = np.maximum(
                np.bincount(doc_idx, lines.lengths, chunk.num_rows), 1
            )
            line_scores = pa.StructArray.from_arrays(
                [lines.numbers, good_probs], ["line_no", "good"]
            )
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "score": np.bincount(
                        doc_idx, good_probs * lines.lengths, chunk.num_rows
                    )
                    / doc_lengths,
                    "lines": list_array(line_scores, lines.bounds),
                }
            )

    ship_package(documents.sparkSession)
    texts = select_texts(documents).withColumn("text", F.make_valid_utf8("text"))
    return texts.mapInArrow(
        score_batches,
        "doc_id long, score double, lines array<struct<line_no: long, good: double>>",
    )
