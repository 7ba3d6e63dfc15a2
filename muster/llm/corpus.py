"""Corpus table reader and the document projections shared by all operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from muster.sources.files import escape_glob


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``documents``, ``labels``, ``benchmark``, ``embeddings`` or ``pages`` from ``<name>.parquet``."""
    return spark.read.parquet(escape_glob(f"{data_dir}/{name}.parquet"))


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text"), F.lit(""))


def select_texts(documents: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and a non-null ``text`` to avoid name collisions with an operator's columns."""
    return documents.select(
        F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")
    )


def select_texts_with_id(documents: DataFrame) -> DataFrame:
    """Apply `select_texts` and drop rows with a null ``doc_id``, for operators that rank documents by it."""
    return select_texts(documents).filter(F.col("doc_id").isNotNull())


def sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, label_column: str, sample_size: int
) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``label`` for at most ``sample_size`` labelled ids, sampled by id hash.

    Null labels are ignored. If an id has multiple labels, the maximum is used.
    """
    sampled_labels = (
        labels.filter(F.col("doc_id").isNotNull() & F.col(label_column).isNotNull())
        .groupBy(F.col("doc_id").cast("long").alias("doc_id"))
        .agg(F.max(F.col(label_column).cast("int")).alias("label"))
        .orderBy(F.xxhash64("doc_id"))
        .limit(sample_size)
    )
    return select_texts(documents).join(F.broadcast(sampled_labels), "doc_id")
