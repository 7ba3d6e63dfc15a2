"""Audit a replica of a web archive against its original with Merkle trees.

A file's leaves are the SHA-256 digests of its records. Each internal node covers a fixed offset range and
hashes its children in order. Trees are stored by level, so an audit compares the roots and then descends
only into mismatched nodes. The original's tree can be persisted and reused for later audits.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from muster.llm.runtime import materialize
from muster.llm.warc import RECORD_BOUNDARY, extract_header_field, read_warc
from muster.session import run_concurrently, new_scratch_path
from muster.sources.files import HadoopFolder, escape_glob

# Bytes covered by a node at each level between the leaves and a file's root.
RANGE_BYTES = (1 << 16, 1 << 23)
_NODE_SCHEMA = "file string, offset long, digest binary"
_RECORD_SCHEMA = f"{_NODE_SCHEMA}, length long, record_id string, target_uri string"


def _range_start(range_size: int | None) -> Column:
    """Round ``offset`` down to a multiple of ``range_size``. None treats the whole file as one range."""
    return (
        F.lit(0).cast("long")
        if range_size is None
        else F.col("offset") - F.col("offset") % range_size
    )


def _build_leaf_nodes(records: DataFrame) -> DataFrame:
    """Hash records before any shuffle, then compute their offsets with prefix sums within and across splits."""
    content = F.col("content")
    hashed = materialize(
        records.filter(F.col("file").isNotNull() & content.isNotNull()).select(
            "file",
            F.coalesce("split", F.lit(0)).alias("split"),
            "position",
            F.unhex(F.sha2(content, 256)).alias("digest"),
            F.length(content).cast("long").alias("length"),
            extract_header_field(content, "WARC-Record-ID").alias("record_id"),
            extract_header_field(content, "WARC-Target-URI").alias("target_uri"),
        )
    )
    record_size = F.col("length") + len(RECORD_BOUNDARY)
    split_sizes = hashed.groupBy("file", "split").agg(
        F.sum(record_size).alias("extent")
    )
    split_offset = F.sum("extent").over(
        Window.partitionBy("file").orderBy("split")
    ) - F.col("extent")
    split_window = Window.partitionBy("file", "split").orderBy("position", "digest")
    offset = (
        F.col("before")
        + F.sum(record_size).over(
            split_window.rowsBetween(Window.unboundedPreceding, 0)
        )
        - record_size
    )
    joined = hashed.join(
        split_sizes.select("file", "split", split_offset.alias("before")),
        ["file", "split"],
    )
    return joined.select(
        "file", offset.alias("offset"), "digest", "length", "record_id", "target_uri"
    )


def _build_parent_nodes(children: DataFrame, range_size: int | None) -> DataFrame:
    sorted_children = F.sort_array(F.collect_list(F.struct("offset", "digest")))
    serialized = F.transform(
        sorted_children,
        lambda child: F.concat_ws(
            ":", child.offset.cast("string"), F.hex(child.digest)
        ),
    )
    digest = F.unhex(F.sha2(F.array_join(serialized, ","), 256))
    return (
        children.groupBy("file", _range_start(range_size).alias("start"))
        .agg(digest)
        .toDF("file", "offset", "digest")
    )


@dataclass(frozen=True)
class MerkleTrees:
    """Persisted Merkle trees, one per archive file. Level 0 holds the records and level `height` the roots."""

    spark: SparkSession
    location: str
    range_bytes: tuple[int, ...]

    @classmethod
    def build(
        cls,
        records: DataFrame,
        location: str | None = None,
        range_bytes: tuple[int, ...] = RANGE_BYTES,
    ) -> MerkleTrees:
        """Store the trees of the rows of `read_warc` in a new folder, by default under ``spark.checkpoint.dir``.

        Each of ``range_bytes`` must be a multiple of the one before. Rows without a file or content are ignored.
        """
        if any(
            larger % smaller for smaller, larger in zip(range_bytes, range_bytes[1:])
        ):
            raise ValueError("Each range must be a multiple of the one below it.")
        spark = records.sparkSession
        trees = cls(spark, location or new_scratch_path(spark), tuple(range_bytes))
        _build_leaf_nodes(records).write.parquet(trees._path(0))
        for level in range(1, trees.height + 1):
            _build_parent_nodes(
                trees.level(level - 1), trees.node_bytes(level)
            ).write.parquet(trees._path(level))
        HadoopFolder(spark, trees.location).publish(
            "shape", json.dumps(trees.range_bytes)
        )
        return trees

    @classmethod
    def load(cls, spark: SparkSession, location: str) -> MerkleTrees:
        """Load the trees written by a completed `build`."""
        shape_json = HadoopFolder(spark, location).newest("shape")
        if shape_json is None:
            raise FileNotFoundError(f"No complete Merkle trees in {location}.")
        return cls(spark, location, tuple(json.loads(shape_json)))

    @property
    def height(self) -> int:
        """The level of the root nodes."""
        return len(self.range_bytes) + 1

    def node_bytes(self, level: int) -> int | None:
        """Return the bytes covered by a node at a non-leaf level, or None for a root, which covers a whole file."""
        return self.range_bytes[level - 1] if level < self.height else None

    def level(self, level: int) -> DataFrame:
        """Read the nodes of one level: ``file``, ``offset`` and ``digest``, plus record metadata at level 0."""
        return self.spark.read.schema(
            _NODE_SCHEMA if level else _RECORD_SCHEMA
        ).parquet(escape_glob(self._path(level)))

    def _path(self, level: int) -> str:
        return f"{self.location}/level-{level}"


def _find_mismatched_nodes(
    original: MerkleTrees, replica: MerkleTrees, level: int, parents: DataFrame | None
) -> DataFrame:
    """Return the children of ``parents`` that differ or exist on only one side, with one struct column per side."""
    sides = []
    for side, trees in (("expected", original), ("actual", replica)):
        nodes = trees.level(level)
        details = F.struct(*nodes.columns[2:]).alias(side)
        if parents is not None:
            with_parent = nodes.withColumn(
                "parent", _range_start(trees.node_bytes(level + 1))
            )
            nodes = with_parent.join(
                parents.selectExpr("file", "offset AS parent"),
                ["file", "parent"],
                "left_semi",
            )
        sides.append(nodes.select("file", "offset", details))
    return (
        sides[0]
        .join(sides[1], ["file", "offset"], "full")
        .filter("NOT expected.digest <=> actual.digest")
    )


def compare_trees(original: MerkleTrees, replica: MerkleTrees) -> DataFrame:
    """Return one row for each record that differs in the replica, or no rows if the roots match.

    The columns are ``file``, ``finding``, ``offset`` and ``length`` in the original, ``replica_offset`` and
    ``replica_length``, ``record_id`` and ``target_uri``. Offsets refer to the contents returned by `read_warc`.
    A record is ``moved`` if its bytes are intact at another offset, for example after an earlier record changed
    length. It is ``corrupt`` if the replica has different bytes for the same record ID or, failing that, at the
    same offset. Unmatched records are ``missing`` from the replica or ``unexpected`` in it. Duplicate records
    are matched in offset order.
    """
    if original.range_bytes != replica.range_bytes:
        raise ValueError("Trees of different shapes can't be compared.")
    mismatches = None
    for level in range(original.height, -1, -1):
        mismatches = materialize(
            _find_mismatched_nodes(original, replica, level, mismatches)
        )
    expected, actual = (
        mismatches.filter(F.col(side).isNotNull()).select("file", "offset", f"{side}.*")
        for side in ("expected", "actual")
    )
    matched_dfs = []
    for finding, join_key in (
        ("moved", "digest"),
        ("corrupt", "record_id"),
        ("corrupt", "offset"),
    ):
        joined = materialize(_join_by_occurrence(expected, actual, join_key))
        matched_dfs.append(
            joined.filter("expected IS NOT NULL AND actual IS NOT NULL").withColumn(
                "finding", F.lit(finding)
            )
        )
        expected = joined.filter("actual IS NULL").select("expected.*")
        actual = joined.filter("expected IS NULL").select("actual.*")
    unmatched_finding = F.when(F.col("actual").isNull(), "missing").otherwise(
        "unexpected"
    )
    result = joined.filter("expected IS NULL OR actual IS NULL").withColumn(
        "finding", unmatched_finding
    )
    for matched_df in matched_dfs:
        result = result.unionByName(matched_df)
    return result.selectExpr(
        "coalesce(expected.file, actual.file) AS file",
        "finding",
        "expected.offset AS offset",
        "expected.length AS length",
        "actual.offset AS replica_offset",
        "actual.length AS replica_length",
        "coalesce(expected.record_id, actual.record_id) AS record_id",
        "coalesce(expected.target_uri, actual.target_uri) AS target_uri",
    )


def _join_by_occurrence(
    expected: DataFrame, actual: DataFrame, join_key: str
) -> DataFrame:
    """Full outer join on file and ``join_key``, pairing the n-th occurrence of a key on each side."""
    occurrence = (
        F.row_number()
        .over(Window.partitionBy("file", join_key).orderBy("offset"))
        .alias("turn")
    )
    left, right = (
        records.select("file", join_key, occurrence, F.struct("*").alias(side))
        for side, records in (("expected", expected), ("actual", actual))
    )
    return left.join(right, ["file", join_key, "turn"], "full").select(
        "expected", "actual"
    )


def audit_records(
    original: DataFrame, replica: DataFrame, range_bytes: tuple[int, ...] = RANGE_BYTES
) -> DataFrame:
    """Build Merkle trees for two `read_warc` DataFrames and compare them with `compare_trees`.

    Empty and very long records are hashed in full, extra columns are ignored, and two empty archives match.
    """
    trees = run_concurrently(
        original.sparkSession,
        lambda records: MerkleTrees.build(records, range_bytes=range_bytes),
        [original, replica],
    )
    return compare_trees(*trees)


def audit_folders(
    spark: SparkSession, original_path: str, replica_path: str
) -> DataFrame:
    """Compare two folders of WARC files. See `compare_trees` for the output columns."""
    return audit_records(
        read_warc(spark, original_path), read_warc(spark, replica_path)
    )
