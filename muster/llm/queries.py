"""Report queries that apply each operator to a directory of corpus tables and format the result."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from muster.llm.corpus import read_corpus_table
from muster.llm.decontamination import flag_contaminated
from muster.llm.near_dedup import find_near_duplicate_clusters
from muster.llm.neighbours import find_nearest_neighbours
from muster.llm.quality import fit_quality, score_quality
from muster.llm.secret_scan import PATTERN_RULES, scan_secrets
from muster.llm.suffix_dedup import remove_repeated_passages
from muster.llm.toxicity import fit_toxicity, score_toxicity

_NUM_FOLDS = 5
_QUALITY_THRESHOLD = 0.3
_QUERY_ID_MODULUS = 20


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret count per pattern, a digest of those spans, and all spans as a string."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    kinds = [rule.kind for rule in PATTERN_RULES]
    return scan_secrets(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        *[
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in kinds
        ],
        F.sha2(format_spans(filter_by_kind(*kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and prediction, training without the labels of the ``held_out`` fold."""
    documents = read_corpus_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % _NUM_FOLDS == 0
    model = fit_quality(
        documents, read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (F.col("score") >= _QUALITY_THRESHOLD).cast("int")
    return score_quality(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each document contains benchmark items, how many, and how closely they match."""
    documents, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return flag_contaminated(documents, benchmark)


def toxicity_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected severity (0 = clean, 1 = mild, 2 = severe) and whether it is toxic."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return score_toxicity(
        documents, fit_toxicity(documents, read_corpus_table(spark, data_dir, "labels"))
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether it is the representative to keep."""
    return find_near_duplicate_clusters(read_corpus_table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how much of each document repeats 50+ byte passages of earlier ones, and a digest of the rest."""
    return remove_repeated_passages(
        read_corpus_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 nearest neighbours, among all embeddings, of each embedding whose id is divisible by 20."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        embeddings, embeddings.filter(F.col("vec_id") % _QUERY_ID_MODULUS == 0)
    )
