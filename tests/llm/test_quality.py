"""Tests for the line quality model: agreement with brute-force enumeration and accuracy on held-out documents."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pytest

from muster.llm.fitting import sigmoid
from muster.llm.quality import (
    fit_quality,
    forward_backward,
    negative_log_likelihood,
    score_quality,
)
from tests.llm.samples import create_documents_df, generate_text

DOCUMENT_OFFSETS = np.array([0, 4, 5, 11])


def good_line(seed, words: int = 30) -> str:
    return generate_text(words, seed).capitalize() + "."


def junk_line(seed, words: int = 30) -> str:
    text = generate_text(words, seed)
    variants = [
        text.upper().replace(" ", "!! "),
        text.replace(" ", " | "),
        " ".join(text.split()[:1] * words),
    ]
    return random.Random(repr(seed)).choice(variants)


def make_document_text(doc_id: int) -> str:
    return "\n".join(
        (good_line if doc_id % 3 else junk_line)((doc_id, line_no))
        for line_no in range(doc_id % 5 + 1)
    )


def enumerate_label_sequences(
    emissions: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    labels = np.array(list(itertools.product((0, 1), repeat=len(emissions))))
    weights = np.exp(
        labels @ emissions + transitions[labels[:, :-1], labels[:, 1:]].sum(axis=1)
    )
    return labels, weights / weights.sum()


@pytest.fixture(scope="module")
def model(spark):
    labels = [(doc_id, int(doc_id % 3 > 0)) for doc_id in range(150)] + [
        (1, 1),
        (1, None),
        (None, 0),
        (150, 0),
        (999, 1),
    ]
    documents_df = create_documents_df(
        spark,
        [
            *((doc_id, make_document_text(doc_id)) for doc_id in range(150)),
            (150, None),
            (None, "x"),
        ],
    )
    return fit_quality(
        documents_df, spark.createDataFrame(labels, "doc_id long, quality int")
    )


def test_marginals_match_brute_force():
    rng = np.random.default_rng(0)
    emissions = rng.normal(size=11)
    transitions = rng.normal(size=(2, 2))
    chains = [
        enumerate_label_sequences(emissions[start:end], transitions)
        for start, end in zip(DOCUMENT_OFFSETS, DOCUMENT_OFFSETS[1:])
    ]
    marginals = sigmoid(
        emissions
        + sum(forward_backward(emissions, np.array([0, 0, 4, 5, 5, 11]), transitions))
    )
    assert marginals == pytest.approx(
        np.concatenate([probs @ labels for labels, probs in chains])
    )


def test_loss_and_gradient_match_brute_force():
    rng = np.random.default_rng(1)
    features = rng.normal(size=(11, 3))
    true_labels = rng.integers(2, size=11)
    params = rng.normal(size=7)

    def brute_force_loss(theta: np.ndarray) -> float:
        total = 0.0
        for start, end in zip(DOCUMENT_OFFSETS, DOCUMENT_OFFSETS[1:]):
            labels, probs = enumerate_label_sequences(
                features[start:end] @ theta[:3], theta[3:].reshape(2, 2)
            )
            total -= np.log(
                probs[(labels == true_labels[start:end]).all(axis=1)].item()
            )
        return total

    loss, gradient = negative_log_likelihood(
        params, features, true_labels, DOCUMENT_OFFSETS
    )
    assert loss == pytest.approx(brute_force_loss(params))
    assert gradient == pytest.approx(
        [
            (brute_force_loss(params + step) - brute_force_loss(params - step)) / 2e-6
            for step in np.eye(7) * 1e-6
        ],
        abs=1e-6,
    )


def test_classifies_held_out_documents(spark, model):
    rows = score_quality(
        create_documents_df(
            spark,
            ((doc_id, make_document_text(doc_id)) for doc_id in range(1000, 1100)),
        ),
        model,
    ).collect()
    assert sum((row.score >= 0.5) == (row.doc_id % 3 > 0) for row in rows) >= 98


def test_score_is_length_weighted_over_all_lines_of_long_document(spark, model):
    lines = (
        [good_line(seed, 10) for seed in range(3000)]
        + [""]
        + [junk_line(seed, 60) for seed in range(3000)]
    )
    (row,) = score_quality(
        create_documents_df(spark, [(1, "\n".join(lines))]), model
    ).collect()
    assert [line.line_no for line in row.lines] == [
        line_no for line_no in range(6001) if line_no != 3000
    ]
    weighted_mean = np.average(
        [line.good for line in row.lines],
        weights=[len(lines[line.line_no]) for line in row.lines],
    )
    assert row.score == pytest.approx(weighted_mean) and 0.05 < row.score < 0.2


def test_scores_null_blank_and_duplicate_rows_independently(spark, model):
    rows = [
        (1, None),
        (2, ""),
        (3, " \n\t\n"),
        (None, make_document_text(1)),
        (4, make_document_text(1)),
        (4, make_document_text(1)),
    ]
    scores = sorted(
        row.score
        for row in score_quality(create_documents_df(spark, rows), model).collect()
    )
    assert (
        scores == pytest.approx([0, 0, 0, scores[-1], scores[-1], scores[-1]])
        and scores[-1] > 0.5
    )
    assert [
        row.score
        for row in score_quality(
            create_documents_df(spark, [(1, None)]), model
        ).collect()
    ] == [0]
    assert score_quality(create_documents_df(spark, []), model).collect() == []


def test_empty_training_set_gives_neutral_score(spark):
    untrained_model = fit_quality(
        create_documents_df(spark, []),
        spark.createDataFrame([], "doc_id long, quality int"),
    )
    assert score_quality(
        create_documents_df(spark, [(1, "a\nb")]), untrained_model
    ).first().score == pytest.approx(0.5)
