"""Grade the toxicity of texts by cumulative-link ordinal regression.

A text has one latent score, a weighted sum of sparse features. All grades share the weights and differ
only in their threshold: ``P(grade >= k) = sigmoid(score - threshold[k])``.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from muster.llm.arrays import (
    splitmix64_at,
    find_sorted,
    list_array,
    flatten_lists,
    counts_to_offsets,
    run_lengths,
    run_starts,
    iter_text_chunks,
)
from muster.llm.corpus import sample_labelled_documents, text_or_empty, select_texts
from muster.llm.fitting import minimize, sigmoid
from muster.llm.runtime import ship_package, materialize
from muster.llm.words import split_words, count_terms

MAX_TRAINING_DOCUMENTS = 100_000
MAX_FEATURES = 4096
# A word's prefix is used as an additional stem feature, so that inflected forms also match.
_STEM_PREFIX_BYTES = 6
# Feature selection thresholds: the minimum ratio of toxic to clean document frequency, and the minimum
# G-test statistic, which about one in a million unrelated features reaches by chance.
_MIN_LIFT = 5.0
_MIN_EVIDENCE = 23.0
_L2_PENALTY = 0.05


@dataclass(frozen=True)
class _SparseFeatures:
    """A sparse document-term matrix in COO format, with the word count of each text."""

    rows: np.ndarray
    columns: np.ndarray
    counts: np.ndarray
    words: np.ndarray

    @property
    def values(self) -> np.ndarray:
        return np.log2(1.0 + self.counts)

    @property
    def lengths(self) -> np.ndarray:
        """Log-scaled text lengths, which control for chance term matches in longer texts."""
        return np.log1p(self.words / 1000)


@dataclass(frozen=True)
class ToxicityModel:
    """Model parameters: sorted term hashes, term weights, a text length weight and one threshold per grade above 0."""

    terms: np.ndarray
    weights: np.ndarray
    length_weight: float
    thresholds: np.ndarray

    def at_least(self, texts: pa.Array) -> np.ndarray:
        """Return ``P(grade >= k)`` for each text and each grade ``k`` above 0."""
        return sigmoid(
            self._scores(_extract_features(texts, self.terms))[:, None]
            - self.thresholds
        )

    def _scores(self, features: _SparseFeatures) -> np.ndarray:
        term_scores = np.bincount(
            features.rows,
            features.values * self.weights[features.columns],
            len(features.words),
        )
        return term_scores + self.length_weight * features.lengths


def _extract_terms(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the `count_terms` result for words and stems, followed by the word count of each text."""
    words = split_words(texts)
    rows = words.rows
    has_stem = words.lengths >= _STEM_PREFIX_BYTES
    hashes = np.concatenate(
        [words.hashes(), splitmix64_at(words.hashes(_STEM_PREFIX_BYTES)[has_stem], 0)]
    )
    return *count_terms(hashes, np.concatenate([rows, rows[has_stem]])), words.counts


def _extract_features(texts: pa.Array, vocabulary: np.ndarray) -> _SparseFeatures:
    terms, rows, counts, word_counts = _extract_terms(texts)
    found, columns = find_sorted(vocabulary, terms)
    row_order = np.argsort(rows[found], kind="stable")
    return _SparseFeatures(
        rows[found][row_order],
        columns[row_order],
        counts[found][row_order],
        word_counts,
    )


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches, 4 << 20):
        terms, rows, _, _ = _extract_terms(chunk["text"])
        if len(terms):
            term_starts = run_starts(terms)
            toxic_counts = np.add.reduceat(
                (chunk["label"].to_numpy() > 0)[rows].astype(np.int64), term_starts
            )
            clean_counts = run_lengths(term_starts, len(terms)) - toxic_counts
            yield pa.record_batch(
                {
                    "term": terms[term_starts],
                    "toxic": toxic_counts,
                    "clean": clean_counts,
                }
            )


def _select_vocabulary(examples_df: DataFrame, max_features: int) -> np.ndarray:
    """Select the terms most strongly associated with toxicity, using distributed document frequency counts."""
    toxic_total, clean_total = examples_df.agg(
        F.count_if(F.col("label") > 0), F.count_if(F.col("label") <= 0)
    ).first()
    if not toxic_total or not clean_total:
        return np.empty(0, np.int64)
    toxic = F.col("toxic")
    clean = F.col("clean")
    total = toxic_total + clean_total

    def g_test_term(
        observed: Column, class_total: int, expected_rate: Column
    ) -> Column:
        return F.when(
            observed > 0, observed * F.log(observed / (expected_rate * class_total))
        ).otherwise(0.0)

    pooled_rate = (toxic + clean) / total
    g_statistic = 2 * sum(
        g_test_term(observed, class_total, pooled_rate)
        + g_test_term(class_total - observed, class_total, 1 - pooled_rate)
        for observed, class_total in ((toxic, toxic_total), (clean, clean_total))
    )
    selected_df = (
        examples_df.mapInArrow(
            _count_document_frequencies, "term long, toxic long, clean long"
        )
        .groupBy("term")
        .agg(F.sum(toxic).alias("toxic"), F.sum(clean).alias("clean"))
        .filter(
            (toxic / toxic_total >= _MIN_LIFT * clean / clean_total)
            & (g_statistic >= _MIN_EVIDENCE)
        )
        .orderBy(g_statistic.desc(), "term")
        .limit(max_features)
    )
    return np.array(sorted(row.term for row in selected_df.collect()), np.int64)


def _collect_features(
    examples_df: DataFrame, vocabulary: np.ndarray
) -> tuple[_SparseFeatures, np.ndarray]:
    """Vectorize the examples, deduplicate by ``doc_id``, and collect the features and labels to the driver."""

    def vectorize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            features = _extract_features(chunk["text"], vocabulary)
            offsets = counts_to_offsets(
                np.bincount(features.rows, minlength=chunk.num_rows)
            )
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "label": chunk["label"],
                    "words": features.words,
                    "terms": list_array(features.columns, offsets),
                    "counts": list_array(features.counts, offsets),
                }
            )

    vectors_df = examples_df.mapInArrow(
        vectorize,
        "doc_id long, label int, words long, terms array<long>, counts array<long>",
    )
    longest_row = F.max(F.struct("words", "terms", "counts", "label")).alias("row")
    table = (
        materialize(vectors_df.groupBy("doc_id").agg(longest_row))
        .select("doc_id", "row.*")
        .toArrow()
        .sort_by("doc_id")
    )
    (columns, sizes), (counts, _) = flatten_lists(table["terms"]), flatten_lists(
        table["counts"]
    )
    rows = np.repeat(np.arange(table.num_rows), sizes)
    return _SparseFeatures(
        rows, columns, counts, table["words"].to_numpy()
    ), np.maximum(table["label"].to_numpy(), 0)


def _fit_ordinal(
    vocabulary: np.ndarray, features: _SparseFeatures, grades: np.ndarray
) -> ToxicityModel:
    """Maximise the L2-penalised likelihood. Threshold gaps are fitted in log space to keep the thresholds ordered."""
    max_grade = int(grades.max())
    num_terms = len(vocabulary)
    values = features.values
    lengths = features.lengths

    def build_model(params: np.ndarray) -> ToxicityModel:
        thresholds = np.cumsum(
            np.concatenate(
                [params[num_terms + 1 : num_terms + 2], np.exp(params[num_terms + 2 :])]
            )
        )
        return ToxicityModel(
            vocabulary, params[:num_terms], float(params[num_terms]), thresholds
        )

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        model = build_model(params)
        scores = model._scores(features)
        cutpoints = np.concatenate([[-np.inf], model.thresholds, [np.inf]])
        lower_margin = scores - cutpoints[grades]
        upper_margin = cutpoints[grades + 1] - scores
        # P(grade) = sigmoid(lower_margin) * sigmoid(upper_margin) * (1 - exp(-gap between the grade's cutpoints)).
        gap_factor = -np.expm1(-np.diff(cutpoints))[grades]
        loss = (
            np.logaddexp(0, -lower_margin)
            + np.logaddexp(0, -upper_margin)
            - np.log(gap_factor)
        ).sum()
        grad_lower = sigmoid(-lower_margin) + 1 / gap_factor - 1
        grad_upper = 1 - 1 / gap_factor - sigmoid(-upper_margin)
        grad_scores = -grad_lower - grad_upper
        grad_cutpoints = (
            np.bincount(grades, grad_lower, max_grade + 2)
            + np.bincount(grades + 1, grad_upper, max_grade + 2)
        )[1:-1]
        grad_gaps = np.cumsum(grad_cutpoints[::-1])[::-1] * np.concatenate(
            [[1.0], np.exp(params[num_terms + 2 :])]
        )
        grad_weights = np.bincount(
            features.columns, values * grad_scores[features.rows], num_terms
        )
        gradient = np.concatenate([grad_weights, [grad_scores @ lengths], grad_gaps])
        return loss + _L2_PENALTY / 2 * params @ params, gradient + _L2_PENALTY * params

    with np.errstate(over="ignore", divide="ignore", invalid="ignore"):
        return build_model(minimize(objective, np.zeros(num_terms + 1 + max_grade)))


def fit_toxicity(
    documents: DataFrame,
    labels_df: DataFrame,
    label_col: str = "toxic",
    num_toxic_grades: int = 2,
    max_documents: int = MAX_TRAINING_DOCUMENTS,
    max_features: int = MAX_FEATURES,
) -> ToxicityModel:
    """Fit a model on at most ``max_documents`` documents. ``label_col`` holds an ordinal grade, where 0 is clean.

    With binary labels, an initial fit scores the toxic documents, which are then split into
    ``num_toxic_grades`` quantile bins used as grades for a second fit. Texts stay on the executors; only
    their counts of at most ``max_features`` selected terms are collected to the driver.

    Null labels are ignored. If either class has no examples, the model predicts every text as clean.
    """
    ship_package(documents.sparkSession)
    examples_df = sample_labelled_documents(
        documents, labels_df, label_col, max_documents
    ).withColumn("text", F.make_valid_utf8("text"))
    vocabulary = _select_vocabulary(examples_df, max_features)
    if not len(vocabulary):
        return ToxicityModel(vocabulary, np.empty(0), 0.0, np.array([np.inf]))
    features, grades = _collect_features(examples_df, vocabulary)
    model = _fit_ordinal(vocabulary, features, grades)
    if grades.max() > 1 or num_toxic_grades < 2:
        return model
    scores = model._scores(features)
    bin_edges = np.quantile(
        scores[grades > 0], np.arange(1, num_toxic_grades) / num_toxic_grades
    )
    return _fit_ordinal(
        vocabulary, features, grades * (1 + np.searchsorted(bin_edges, scores))
    )


def predict_toxicity(text: Column, model: ToxicityModel) -> Column:
    """Predict ``severity``, ``grade``, ``toxic_probability`` and ``toxic`` for non-null text; see `score_toxicity`."""

    @F.arrow_udf("severity double, grade int, toxic_probability double, toxic boolean")
    def predict_batch(texts: pa.Array) -> pa.Array:
        chunks = iter_text_chunks([pa.record_batch({"text": texts})])
        exceedance_probs = np.concatenate(
            [model.at_least(chunk["text"]) for chunk in chunks]
        )
        grade = (exceedance_probs >= 0.5).sum(axis=1, dtype=np.int32)
        columns = [
            exceedance_probs.sum(axis=1),
            grade,
            exceedance_probs[:, 0],
            grade > 0,
        ]
        return pa.StructArray.from_arrays(
            columns, ["severity", "grade", "toxic_probability", "toxic"]
        )

    return predict_batch(F.make_valid_utf8(text))


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, ``severity``, ``grade``, ``toxic_probability`` and ``toxic`` for each row.

    ``severity`` is the expected grade and ``grade`` is the median; a text is ``toxic`` if ``grade`` is above 0.
    Null and empty texts are scored as having no words. Each row is scored independently on its full text,
    even if its ``doc_id`` is null or duplicated. Other columns are ignored, and empty input gives empty output.
    """
    ship_package(documents.sparkSession)
    scored_df = select_texts(documents).select(
        "doc_id", predict_toxicity(F.col("text"), model).alias("toxicity")
    )
    return scored_df.select("doc_id", "toxicity.*")


def drop_toxic(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Filter out the rows that `score_toxicity` classifies as toxic, keeping all columns. Requires no shuffle."""
    ship_package(documents.sparkSession)
    return documents.filter(~predict_toxicity(text_or_empty(), model).toxic)
