"""Tests for the reports and the pipeline on the sample corpus."""

from __future__ import annotations

import hashlib
import os
import zlib
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from muster.llm import queries
from tests.llm.test_neighbours import exact_nearest_neighbours
from tests.llm.test_suffix_dedup import run_reference_dedup


@pytest.fixture(scope="module")
def small_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


def column(data_dir: str, table: str, column_name: str) -> dict:
    arrow_table = pq.read_table(Path(data_dir, f"{table}.parquet"))
    return dict(zip(arrow_table[0].to_pylist(), arrow_table[column_name].to_pylist()))


def test_quality_scores_are_accurate_on_held_out_documents(spark, sample_dir):
    labels = column(sample_dir, "labels", "quality")
    rows = queries.quality_scores(spark, sample_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        and 0 <= row.score <= 1
        for row in rows
    )
    assert (
        np.mean(
            [
                row.predicted == labels[row.doc_id]
                for row in rows
                if row.held_out and row.doc_id in labels
            ]
        )
        >= 0.95
    )


def test_repeated_passages_report_matches_reference(spark, small_dir):
    expected = [
        (
            doc_id,
            size,
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, size, spans, kept_bytes in run_reference_dedup(
            list(column(small_dir, "documents", "text").items()), 50
        )
    ]
    assert sorted(
        map(tuple, queries.repeated_passages(spark, small_dir).collect())
    ) == sorted(expected)


def test_nearest_embeddings_recall(spark, sample_dir):
    vectors = np.array(
        [
            vector
            for _, vector in sorted(
                column(sample_dir, "embeddings", "embedding").items()
            )
        ]
    )
    expected = {
        (query_id, vec_id)
        for query_id in range(0, len(vectors), 20)
        for vec_id in exact_nearest_neighbours(vectors, query_id, 20)
    }
    actual = {
        (row.query_id, row.vec_id)
        for row in queries.nearest_embeddings(spark, sample_dir).collect()
    }
    assert len(actual) == len(expected) and len(actual & expected) >= 0.9 * len(
        expected
    )
