"""Tests for DartMinHash accuracy and for near-duplicate clustering against a brute-force pairwise comparison."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from muster.llm import similar_sets
from muster.llm.near_dedup import (
    dart_minhash_signatures,
    drop_near_duplicates,
    find_near_duplicate_clusters,
)
from tests.llm.samples import (
    brute_force_components,
    create_documents_df,
    replace_random_words,
    to_sorted_tuples,
    generate_text,
)


def shingles(text: str | None) -> Counter:
    words = (text or "").lower().split()
    return Counter(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)))


def are_near(one: Counter, other: Counter) -> bool:
    overlap = sum(
        min(one[shingle], other[shingle]) for shingle in one.keys() & other.keys()
    )
    return overlap > 0 and overlap / (one.total() + other.total() - overlap) >= 0.8


@pytest.mark.parametrize(
    ("elements", "scale"), [(2, 1.0), (50, 0.3), (50, 8.0), (60_000, 2.0)]
)
def test_signature_match_rate_approximates_weighted_jaccard(elements, scale):
    weights = np.random.default_rng(elements).uniform(0.1, 1, (2, elements)) * scale
    set_indices = np.repeat([0, 1], elements)
    element_ids = np.tile(np.arange(elements) * 7919, 2)
    sig_a, sig_b = dart_minhash_signatures(
        set_indices, element_ids, weights.ravel(), 2, 4096
    )
    assert (sig_a == sig_b).mean() == pytest.approx(
        weights.min(axis=0).sum() / weights.max(axis=0).sum(), abs=0.03
    )


def test_signature_is_independent_of_other_sets_in_batch():
    single = dart_minhash_signatures(
        np.zeros(3, int), np.array([5, 6, 7]), np.array([1, 2, 1]), 1, 96
    )
    batched = dart_minhash_signatures(
        np.array([1, 0, 1, 1]), np.array([7, 9, 6, 5]), np.array([1, 900, 2, 1]), 2, 96
    )
    assert (single[0] == batched[1]).all()


def test_clusters_match_brute_force(spark):
    original = generate_text(200, "original")
    passage = generate_text(80, "passage")
    long_text = generate_text(40_000, "long")
    chain = [generate_text(300, "chain")]
    for step in range(6):
        chain.append(replace_random_words(chain[-1], 4, step))
    texts = [
        *[replace_random_words(original, i % 7, i) for i in range(70)],
        *[f"{passage} {generate_text(5 + i, i)}" for i in range(40)],
        *chain,
        *[
            None,
            "",
            " \n",
            "Two words",
            "two  WORDS",
            "two words more",
            original.upper(),
        ],
        *["ha " * 100, "ha " * 90, "ha " * 20],
        *[
            long_text,
            replace_random_words(long_text, 20, 1),
            long_text[: len(long_text) // 2] + generate_text(20_000, "other ending"),
        ],
    ]
    roots = brute_force_components(list(map(shingles, texts)), are_near)
    clusters_df = find_near_duplicate_clusters(
        create_documents_df(spark, [*enumerate(texts), (None, original)])
    )
    expected = [
        (doc_id, root, roots.count(root), doc_id == root)
        for doc_id, root in enumerate(roots)
    ]
    assert sorted(map(tuple, clusters_df.collect())) == expected


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    text_a = generate_text(200, 1)
    text_b = generate_text(200, 2)
    documents_df = create_documents_df(
        spark,
        [
            (5, text_a),
            (5, text_a),
            (5, text_b),
            (6, replace_random_words(text_a, 1, 0)),
            (-3, None),
            (2, ""),
            (None, "no id"),
        ],
    )
    deduped_df = drop_near_duplicates(documents_df)
    assert deduped_df.columns == documents_df.columns
    assert to_sorted_tuples(
        deduped_df.select("doc_id", "text").collect()
    ) == to_sorted_tuples([(5, text_a), (5, text_b), (-3, None)])


def test_empty_input_returns_no_clusters(spark):
    assert find_near_duplicate_clusters(create_documents_df(spark, [])).collect() == []


def test_prefix_filter_deduplicates_shingles_and_preserves_weights(spark, monkeypatch):
    # Synthetic spam: the openings are unrelated, so matches depend only on the repeated phrase that follows.
    texts = [
        f"{generate_text(10 + 7 * (i % 9), i)} {'buy now ' * (100 + 5 * i)}"
        for i in range(60)
    ]
    original_crossing_elements = similar_sets._crossing_elements
    element_counts = []

    def spy_crossing_elements(sets, passes):
        element_counts.append(sets.selectExpr("explode(elements)").count())
        return original_crossing_elements(sets, passes)

    monkeypatch.setattr(similar_sets, "_crossing_elements", spy_crossing_elements)
    cluster_rows = (
        find_near_duplicate_clusters(create_documents_df(spark, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    )
    shingle_counts = list(map(shingles, texts))
    expected = brute_force_components(shingle_counts, are_near)
    assert 1 < len(set(expected)) < 30
    assert [row.class_id for row in cluster_rows] == expected
    assert 0 < sum(element_counts) <= sum(map(len, shingle_counts))
