"""Helpers for building small test corpora. All texts, insults and credentials in these tests are synthetic."""

from __future__ import annotations

import random
from collections.abc import Callable, Hashable, Iterable, Sequence
from itertools import combinations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_SYLLABLES = [
    consonant + vowel for consonant in "bdfgklmnprstvzñ" for vowel in "aeiouéü"
]
# Column names that the operators use internally.
CLASHING_COLUMNS = (
    "node",
    "root",
    "digest",
    "row",
    "group",
    "score",
    "label",
    "line",
    "version",
    "size",
    "item",
    "toxic",
)


def generate_text(num_words: int, seed: Hashable) -> str:
    """Generate deterministic text from random pseudo-words. Different seeds have almost no words in common."""
    rng = random.Random(repr(seed))
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def replace_random_words(text: str, num_edits: int, seed: Hashable) -> str:
    """Return the text with ``num_edits`` randomly chosen words replaced."""
    rng = random.Random(repr(seed))
    words = text.split(" ")
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = generate_text(1, (seed, i)) + "x"
    return " ".join(words)


def create_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a multi-partition DataFrame of ``doc_id`` and ``text``, with extra columns to expose name collisions."""
    rows = list(rows)
    columns = {
        "doc_id": pa.array([row[0] for row in rows], pa.int64()),
        "text": pa.array([row[1] for row in rows], pa.string()),
    }
    df = spark.createDataFrame(pa.table(columns)).repartition(3)
    return df.withColumns(dict.fromkeys(CLASHING_COLUMNS, F.lit("extra")))


def brute_force_components(
    items: Sequence, is_linked: Callable[[object, object], bool]
) -> list[int]:
    """Label each item with the smallest index in its connected component, by checking all pairs."""
    labels = list(range(len(items)))
    for i, j in combinations(range(len(items)), 2):
        if labels[i] != labels[j] and is_linked(items[i], items[j]):
            low, high = sorted((labels[i], labels[j]))
            labels = [low if label == high else label for label in labels]
    return labels


def to_sorted_tuples(rows: Iterable[Sequence]) -> list[tuple]:
    """Return the rows as tuples in a deterministic, null-safe order."""
    return sorted(map(tuple, rows), key=repr)
