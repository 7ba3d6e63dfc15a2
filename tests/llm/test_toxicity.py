"""Tests for toxicity severity grading on held-out documents."""

from __future__ import annotations

import random

import numpy as np
import pytest

from muster.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from tests.llm.samples import create_documents_df, to_sorted_tuples, generate_text

# Nonsense words used as placeholders for real insults.
INSULTS = ("grobnak", "wretchlo", "Ölgötz")


def make_document_text(seed: int, num_insults: int) -> str:
    rng = random.Random(seed)
    words = generate_text(rng.randint(20, 200), seed).split() + rng.choices(
        INSULTS, k=num_insults
    )
    rng.shuffle(words)
    return "the " + " ".join(words)


def fit_toxicity_model(spark, insults_by_grade: tuple[int, ...], highest_label: int):
    grades = {doc_id: doc_id % len(insults_by_grade) for doc_id in range(400)}
    documents = [
        (doc_id, make_document_text(doc_id, insults_by_grade[grade]))
        for doc_id, grade in grades.items()
    ]
    labels = [
        (doc_id, min(grade, highest_label)) for doc_id, grade in grades.items()
    ] + [(0, None), (None, 1), (400, 0)]
    edge_case_rows = [(400, None), (None, "x"), documents[1]]
    return fit_toxicity(
        create_documents_df(spark, documents + edge_case_rows),
        spark.createDataFrame(labels, "doc_id long, toxic int"),
    )


@pytest.fixture(scope="module")
def model(spark):
    return fit_toxicity_model(spark, (0, 2, 12), highest_label=1)


def test_ordinal_labels_give_increasing_thresholds_and_accurate_grades(spark):
    insults_by_grade = (0, 2, 9, 40)
    ordinal_model = fit_toxicity_model(spark, insults_by_grade, highest_label=3)
    assert (
        len(ordinal_model.thresholds) == 3
        and (np.diff(ordinal_model.thresholds) > 0).all()
    )
    held_out_df = create_documents_df(
        spark,
        (
            (doc_id, make_document_text(doc_id, insults_by_grade[doc_id % 4]))
            for doc_id in range(1000, 1200)
        ),
    )
    rows = score_toxicity(held_out_df, ordinal_model).collect()
    assert sum(row.grade == row.doc_id % 4 for row in rows) >= 195
    assert np.mean([abs(row.severity - row.doc_id % 4) for row in rows]) < 0.1


def test_binary_labels_are_refined_into_mild_and_severe_grades(spark, model):
    rows = score_toxicity(
        create_documents_df(
            spark, [(count, make_document_text(7000, count)) for count in (0, 2, 20)]
        ),
        model,
    ).collect()
    assert sorted((row.doc_id, row.grade, row.toxic) for row in rows) == [
        (0, 0, False),
        (2, 1, True),
        (20, 2, True),
    ]


def test_detects_toxicity_regardless_of_case_punctuation_and_length(spark, model):
    texts = [
        "“GROBNAK”—ölgötz!",
        generate_text(200_000, 1) + " grobnak, wretchlo",
        generate_text(200_000, 1),
    ]
    rows = (
        score_toxicity(create_documents_df(spark, enumerate(texts)), model)
        .select("doc_id", "toxic")
        .collect()
    )
    assert to_sorted_tuples(rows) == [(0, True), (1, True), (2, False)]


def test_drop_toxic_keeps_non_toxic_rows_and_preserves_columns(spark, model):
    non_toxic_rows = [(1, None), (2, ""), (None, "hello"), (3, "twice"), (3, "twice")]
    documents_df = create_documents_df(
        spark, [*non_toxic_rows, (3, "grobnak grobnak"), (None, "wretchlo grobnak")]
    )
    filtered_df = drop_toxic(documents_df, model)
    assert filtered_df.columns == documents_df.columns
    assert to_sorted_tuples(
        filtered_df.select("doc_id", "text").collect()
    ) == to_sorted_tuples(non_toxic_rows)
    assert score_toxicity(create_documents_df(spark, []), model).collect() == []


@pytest.mark.parametrize("labels", [[], [(1, 0)], [(1, 1)]])
def test_predicts_non_toxic_when_training_data_lacks_a_class(spark, labels):
    documents_df = create_documents_df(spark, [(1, "grobnak")])
    untrained_model = fit_toxicity(
        documents_df, spark.createDataFrame(labels, "doc_id long, toxic int")
    )
    assert tuple(score_toxicity(documents_df, untrained_model).first()) == (
        1,
        0.0,
        0,
        0.0,
        False,
    )
