"""Tests for detecting injected benchmark items, and for the Hamming index against a brute-force comparison."""

from __future__ import annotations

import random
from itertools import product

import pytest

from muster.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    flag_contaminated,
    join_within_hamming_radius,
)
from tests.llm.samples import (
    create_documents_df,
    replace_random_words,
    to_sorted_tuples,
    generate_text,
)

BENCHMARK_ITEMS = {
    size: generate_text(size, ("item", size))
    for size in (4, 5, 9, 14, 15, 23, 31, 44, 60, 200)
}
BENCHMARK_SCHEMA = "item_id long, text string"


def embed_passage(passage: str, offset: int) -> str:
    return f"{generate_text(offset, offset)} {passage} {generate_text(offset % 3 * 20, -offset)}"


def weighted_jaccard_similarity(left: str, right: str) -> float:
    a, b = (
        {" ".join(words[i : i + 3]) for i in range(len(words) - 2)}
        for words in (left.split(), right.split())
    )
    return sum(map(len, a & b)) / sum(map(len, a | b))


@pytest.fixture(scope="module")
def matches(spark) -> dict[tuple, tuple]:
    verbatim_docs = [
        (size * 100 + offset, embed_passage(item, offset))
        for size, item in BENCHMARK_ITEMS.items()
        for offset in range(13)
    ]
    edited_docs = [
        (-i, embed_passage(replace_random_words(BENCHMARK_ITEMS[44], 1, i), i))
        for i in range(1, 31)
    ]
    edge_case_docs = [
        (1, None),
        (2, ""),
        (3, generate_text(3000, "clean")),
        (4, generate_text(30_000, "long") + " " + BENCHMARK_ITEMS[31]),
        (5, BENCHMARK_ITEMS[23].upper().replace(" ", "!!\n")),
        (6, " ".join(reversed(BENCHMARK_ITEMS[44].split()))),
        (7, f"{BENCHMARK_ITEMS[15]} {BENCHMARK_ITEMS[15]} {BENCHMARK_ITEMS[60]}"),
        *[(8, BENCHMARK_ITEMS[9])] * 2,
        (None, BENCHMARK_ITEMS[31]),
    ]
    items = [
        *BENCHMARK_ITEMS.items(),
        (9, BENCHMARK_ITEMS[9]),
        (None, BENCHMARK_ITEMS[9]),
        (0, None),
        (1, ""),
    ]
    rows = find_contamination(
        create_documents_df(spark, verbatim_docs + edited_docs + edge_case_docs),
        spark.createDataFrame(items, BENCHMARK_SCHEMA),
    ).collect()
    matches_by_key = {
        (row.doc_id, row.item_id): (row.similarity, row.start_word, row.end_word)
        for row in rows
    }
    assert len(matches_by_key) == len(rows)
    return matches_by_key


def test_finds_verbatim_copies_at_every_offset(matches):
    expected = {
        (size * 100 + offset, size): (1.0, offset, offset + size)
        for size in BENCHMARK_ITEMS
        if size >= 5
        for offset in range(13)
    }
    assert {
        key: match for key, match in matches.items() if key[0] >= 100 and key[1]
    } == expected


def test_finds_edited_copies_with_exact_similarity(matches):
    for i in range(1, 31):
        similarity, start, end = matches[-i, 44]
        assert similarity == pytest.approx(
            weighted_jaccard_similarity(
                BENCHMARK_ITEMS[44], replace_random_words(BENCHMARK_ITEMS[44], 1, i)
            ),
            abs=0.02,
        )
        window = " ".join(
            embed_passage(replace_random_words(BENCHMARK_ITEMS[44], 1, i), i).split()[
                start:end
            ]
        )
        assert similarity == pytest.approx(
            weighted_jaccard_similarity(BENCHMARK_ITEMS[44], window)
        )


@pytest.mark.parametrize(("threshold", "max_broadcast_keys"), [(0.5, 10**6), (0.2, 0)])
def test_finds_all_passages_at_or_above_threshold(spark, threshold, max_broadcast_keys):
    # Build synthetic items and perturbed copies, with words replaced, inserted or deleted, or the text truncated.
    items = {
        size: generate_text(size, ("item", size))
        for size in (5, 9, 15, 17, 19, 29, 44, 60)
    }
    texts = []
    expected = {}
    for (size, item), num_edits, variant in product(items.items(), range(6), range(12)):
        edited_words = replace_random_words(
            item, num_edits, (size, num_edits, variant)
        ).split()
        edit_index = random.Random(len(texts)).randrange(size)
        edited_words = [
            edited_words,
            [*edited_words[:edit_index], "added", *edited_words[edit_index:]],
            edited_words[:edit_index] + edited_words[edit_index + 1 :],
            edited_words[: edit_index + 1],
        ][variant % 4]
        doc_words, item_words, candidates = (
            embed_passage(" ".join(edited_words), variant).split(),
            item.split(),
            [(0, 0)],
        )
        for start in range(len(doc_words)):
            passage = doc_words[start : start + size]
            if (
                len(passage) == size
                or not start
                or any(
                    passage[k : k + 3] == item_words[k : k + 3] for k in range(size - 2)
                )
            ):
                candidates.append(
                    (weighted_jaccard_similarity(item, " ".join(passage)), start)
                )
        if (best_match := max(candidates, key=lambda candidate: candidate[0]))[
            0
        ] >= threshold:
            expected[len(texts), size] = best_match
        texts.append(" ".join(doc_words))
    documents_df = create_documents_df(spark, enumerate(texts))
    benchmark_df = spark.createDataFrame(list(items.items()), BENCHMARK_SCHEMA)
    rows = find_contamination(
        documents_df,
        benchmark_df,
        threshold=threshold,
        max_broadcast_keys=max_broadcast_keys,
    ).collect()
    assert len(rows) == len(expected) > 200
    assert {
        (row.doc_id, row.item_id): (row.similarity, row.start_word) for row in rows
    } == expected


def test_handles_edge_case_documents_and_items(matches):
    assert {key: match for key, match in matches.items() if 0 < key[0] < 100} == {
        (4, 31): (1.0, 30_000, 30_031),
        (5, 23): (1.0, 0, 23),
        (7, 15): (1.0, 0, 15),
        (7, 60): (1.0, 30, 90),
        (8, 9): (1.0, 0, 9),
        (8, None): (1.0, 0, 9),
    }


@pytest.mark.parametrize(
    ("radius", "max_broadcast_keys"), [(3, 10**6), (7, 10**6), (9, 0)]
)
def test_hamming_join_matches_brute_force(spark, radius, max_broadcast_keys):
    rng = random.Random(radius)
    item_fingerprints = [rng.getrandbits(60) for _ in range(5)]
    window_fingerprints = [
        rng.choice(item_fingerprints)
        ^ sum(1 << bit for bit in rng.sample(range(60), i % 13))
        for i in range(900)
    ]
    windows_df = spark.createDataFrame(
        [
            (doc_id, 3, 0, fingerprint)
            for doc_id, fingerprint in enumerate(window_fingerprints)
        ],
        "doc_id long, stride int, position int, fingerprint long",
    )
    items_df = spark.createDataFrame(
        [
            (item_id, 3, 0, fingerprint)
            for item_id, fingerprint in enumerate(item_fingerprints)
        ],
        "item long, stride int, shift int, fingerprint long",
    )
    matched_pairs = {
        (row.doc_id, row.item)
        for row in join_within_hamming_radius(
            windows_df, items_df, radius, max_broadcast_keys
        ).collect()
    }
    assert matched_pairs == {
        (doc_id, item_id)
        for doc_id, window_fingerprint in enumerate(window_fingerprints)
        for item_id, item_fingerprint in enumerate(item_fingerprints)
        if (window_fingerprint ^ item_fingerprint).bit_count() <= radius
    }


def test_drop_contaminated_preserves_clean_rows_and_all_columns(spark):
    clean_rows = [(1, None), (2, "fine"), (2, "fine")]
    documents_df = create_documents_df(
        spark,
        [*clean_rows, (3, embed_passage(BENCHMARK_ITEMS[15], 4)), (None, "no id")],
    )
    clean_df = drop_contaminated(
        documents_df,
        spark.createDataFrame([(1, BENCHMARK_ITEMS[15])], BENCHMARK_SCHEMA),
    )
    assert clean_df.columns == documents_df.columns
    assert to_sorted_tuples(clean_df.select("doc_id", "text").collect()) == clean_rows


def test_handles_empty_inputs(spark):
    flagged_df = flag_contaminated(
        create_documents_df(spark, [(1, BENCHMARK_ITEMS[60])]),
        spark.createDataFrame([], BENCHMARK_SCHEMA),
    )
    assert to_sorted_tuples(flagged_df.collect()) == [(1, False, 0, 0.0)]
    assert (
        flag_contaminated(
            create_documents_df(spark, []),
            spark.createDataFrame([(1, BENCHMARK_ITEMS[5])], BENCHMARK_SCHEMA),
        ).collect()
        == []
    )
