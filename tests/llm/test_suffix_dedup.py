"""Tests for suffix array construction and repeated passage removal against brute-force substring lookup."""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from muster.llm.suffix_dedup import (
    longest_previous_factors,
    remove_repeated_passages,
    build_suffix_array,
)
from tests.llm.samples import (
    create_documents_df,
    replace_random_words,
    to_sorted_tuples,
    generate_text,
)


def run_reference_dedup(rows: list[tuple], min_length: int) -> list[tuple]:
    """Deduplicate by brute force and return each row's ``doc_id``, size, removed spans and kept bytes."""
    rows = [
        (doc_id, (text or "").encode()) for doc_id, text in rows if doc_id is not None
    ]
    first_doc_ids = {}
    for doc_id, data in sorted(rows, reverse=True):
        first_doc_ids.update(
            (data[i : i + min_length], doc_id)
            for i in range(len(data) - min_length + 1)
        )
    results = []
    for doc_id, data in rows:
        duplicate_mask = bytearray(len(data))
        for i in range(len(data) - min_length + 1):
            if first_doc_ids[data[i : i + min_length]] < doc_id:
                duplicate_mask[i : i + min_length] = b"\1" * min_length
        kept_bytes = b"".join(
            data[slice(*run.span())] for run in re.finditer(b"\0+", duplicate_mask)
        )
        results.append(
            (
                doc_id,
                len(data),
                [run.span() for run in re.finditer(b"\1+", duplicate_mask)],
                kept_bytes,
            )
        )
    return to_sorted_tuples(results)


def run_spark_dedup(
    spark, rows: list[tuple], min_length: int, **options
) -> list[tuple]:
    results = remove_repeated_passages(
        create_documents_df(spark, rows), min_length, **options
    ).collect()
    return to_sorted_tuples(
        (row.doc_id, row.n_bytes, list(map(tuple, row.removed)), bytes(row.kept))
        for row in results
    )


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.sampled_from([0, 1, 255]), st.integers(0, 5)),
        min_size=6,
        max_size=60,
    )
)
def test_longest_previous_factors_match_brute_force(pairs):
    data = bytes(byte for byte, _ in pairs)
    ranks = np.array([rank for _, rank in pairs[:-5]])
    suffix_array, lcp = build_suffix_array(
        np.frombuffer(data, np.uint8), np.arange(len(ranks)), 6
    )
    suffixes = [data[i : i + 6] for i in range(len(ranks))]
    assert [suffixes[i] for i in suffix_array] == sorted(suffixes)
    assert longest_previous_factors(ranks[suffix_array], lcp).tolist() == [
        max(
            (
                len(os.path.commonprefix([suffixes[i], suffixes[j]]))
                for j in suffix_array
                if ranks[j] < ranks[i]
            ),
            default=0,
        )
        for i in suffix_array
    ]


@pytest.mark.parametrize(
    "options",
    [{}, {"group_bytes": 9000, "shard_suffixes": 1500}],
    ids=["one group", "many groups"],
)
def test_edge_cases_and_repeated_texts_match_reference(spark, options):
    passage = generate_text(60, "passage")
    long_text = generate_text(15_000, "long")
    self_repeated = generate_text(30, "own")
    min_length_text = "".join(
        random.Random(0).choices("abcdefghijklmnopqrstuvwxyz", k=50)
    )
    rows = [
        *[
            (100 + i, f"{generate_text(i % 9, i)} {passage} {generate_text(i % 4, -i)}")
            for i in range(90)
        ],
        *[
            (1, None),
            (2, ""),
            (3, "short"),
            (4, "short"),
            (None, passage),
            (-7, self_repeated + self_repeated),
            (5, self_repeated),
        ],
        *[
            (10, min_length_text),
            (11, min_length_text),
            (12, f"<{min_length_text[:49]}>"),
            (13, f"é{min_length_text}{min_length_text}é"),
            (14, min_length_text[25:]),
            (15, min_length_text[:25]),
        ],
        *[
            (20, long_text),
            (21, replace_random_words(long_text, 40, 0)),
            (22, long_text),
            (19, long_text[-300:]),
        ],
        *[
            (30, "a" * 40_000),
            (31, "b" + "a" * 70),
            (32, "ha " * 900),
            (33, "ha " * 700 + "\0" * 60),
            (34, "\0" * 51),
        ],
        *[
            (40, generate_text(40, 1)),
            (40, generate_text(40, 1)),
            (40, generate_text(40, 1) + self_repeated),
            (41, generate_text(40, 1)),
            (41, generate_text(40, 2)),
        ],
    ]
    assert run_spark_dedup(spark, rows, 50, **options) == run_reference_dedup(rows, 50)


@pytest.mark.parametrize("length", [1, 13])
def test_random_texts_with_frequent_repeats_match_reference(spark, length):
    rng = random.Random(length)
    rows = [
        (rng.randrange(90), "".join(rng.choices("aé", k=rng.randrange(60))))
        for _ in range(60)
    ]
    assert run_spark_dedup(
        spark, rows, length, group_bytes=700, shard_suffixes=100
    ) == run_reference_dedup(rows, length)


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_empty_input_and_null_text_match_reference(spark, rows):
    assert run_spark_dedup(spark, rows, 50) == run_reference_dedup(rows, 50)
