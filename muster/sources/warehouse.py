"""Parquet tables with atomic, manifest-based commits.

Every load follows the write-audit-publish pattern: Spark writes Parquet to a new directory, an optional
check validates it, and only then is a manifest committed that lists the table's current directories.
A failed load leaves the table unchanged, a load can read the table it overwrites, and no data is deleted.
Concurrent writers to the same table are not supported.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from typing import Any
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from muster.functions.columns import quoted
from muster.sources.files import HadoopFolder, escape_glob

_LOAD_ID_KEY = "load-id"
_VIEWS_DIR = "_views"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class MissingTableError(FileNotFoundError):
    """Raised when a required table does not exist."""


def _format_partition_value(value: Any) -> str:
    """Format a value as Spark does in partition directory names."""
    if value is None or value == "":
        return _NULL_PARTITION
    return str(value).lower() if isinstance(value, bool) else str(value)


def _is_in_partition(folder: str, partition: Mapping[str, Any]) -> bool:
    segments = {unquote(segment) for segment in folder.split("/")}
    return all(
        f"{column}={_format_partition_value(value)}" in segments
        for column, value in partition.items()
    )


class Warehouse:
    """A collection of tables stored under one root directory."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.folder = HadoopFolder(spark, location)

    @property
    def location(self) -> str:
        """The warehouse root directory, which downstream jobs can use as their input."""
        return self.folder.location

    def has(self, name: str) -> bool:
        """Return whether the table has been published."""
        return self._manifest(name) is not None

    def tables(self) -> list[str]:
        """List the names of the published tables."""
        return [
            name
            for path in self.folder.glob("*/_manifests")
            if self.has(name := path.partition("/")[0])
        ]

    def edition(self, name: str) -> str | None:
        """Return a version fingerprint for a warehouse or plain Parquet table, or None if neither exists.

        The fingerprint changes whenever the table does. A table with ``copy_of`` in its metadata has the
        fingerprint of its source table.
        """
        if self.plain_path(name):
            return self.folder.signature(f"{name}.parquet")
        manifest = self._manifest(name)
        if manifest is None:
            return None
        return (
            manifest["notes"].get("copy_of")
            or uuid.uuid5(uuid.NAMESPACE_URL, " ".join(manifest["folders"])).hex
        )

    def read(self, name: str) -> DataFrame:
        """Read the latest published snapshot of the table. Later loads don't affect the returned DataFrame."""
        manifest = self._manifest(name)
        if manifest is None:
            raise MissingTableError(f"No table {name} in {self.location}.")
        return self._scan(name, manifest)

    def notes(self, name: str) -> dict[str, Any]:
        """Return the progress metadata that the last load committed atomically with its data."""
        return (self._manifest(name) or {}).get("notes", {})

    def replace(self, name: str, df: DataFrame, **options) -> DataFrame:
        """Overwrite the table with ``df`` and return the new snapshot. Options are passed to `_load`."""
        return self._load(name, df, kept=[], **options)

    def revise(self, name: str, df: DataFrame, **options) -> DataFrame:
        """Overwrite the table like `replace`, preserving its partitioning and metadata."""
        manifest = self._manifest(name)
        return self.replace(
            name,
            df,
            partition_by=manifest["partition_by"],
            notes=manifest["notes"],
            **options,
        )

    def append(
        self,
        name: str,
        df: DataFrame,
        superseding: Iterable[Mapping[str, Any]] = (),
        **options,
    ) -> DataFrame:
        """Append ``df`` to the table and return the new snapshot. Options are passed to `_load`.

        The partitions in ``superseding``, each a mapping of column to value, are dropped in the same
        commit, whether or not ``df`` has rows for them. All other existing files are left untouched.
        """
        manifest = self._manifest(name)
        if manifest is None:
            return self.replace(name, df, **options)
        stored_types = {
            field.name: field.dataType.simpleString()
            for field in self._schema(manifest)
        }
        if stored_types != dict(df.dtypes) or manifest["partition_by"] != list(
            options.get("partition_by", ())
        ):
            raise ValueError(
                f"The rows don't have the layout of the stored table {name}."
            )
        superseding = list(superseding)
        retained_folders = [
            folder
            for folder in manifest["folders"]
            if not any(_is_in_partition(folder, spec) for spec in superseding)
        ]
        return self._load(name, df, retained_folders, **options)

    def superseded_folders(self, name: str) -> list[str]:
        """List unreferenced directories left by earlier or failed loads, so that an operator can clean them up."""
        manifest = self._manifest(name) or {"folders": [], "partition_by": []}
        active_load_dirs = {folder.partition("/")[0] for folder in manifest["folders"]}
        unreferenced = [
            load_dir
            for load_dir in self._folders(name, f"{_LOAD_ID_KEY}=*", ())
            if load_dir not in active_load_dirs
        ]
        for load_dir in sorted(active_load_dirs):
            unreferenced += sorted(
                set(self._folders(name, load_dir, manifest["partition_by"]))
                - set(manifest["folders"])
            )
        return [f"{self.location}/{name}/{folder}" for folder in unreferenced]

    def plain_path(self, name: str) -> str | None:
        """Return the glob-escaped path of the plain ``<name>.parquet`` table, or None if it doesn't exist."""
        return (
            escape_glob(f"{self.location}/{name}.parquet")
            if self.folder.exists(f"{name}.parquet")
            else None
        )

    def relation(self, name: str) -> str:
        """Return a SQL identifier for the table that also reflects later loads in this session."""
        if path := self.plain_path(name):
            return f"parquet.{quoted(path)}"
        self.read(name).createOrReplaceTempView(self._relation(name))
        return self._relation(name)

    def publish_view(
        self, view: str, query: str, table: str, location: str | None = None
    ) -> DataFrame:
        """Persist a view definition, register it as a temporary view and return it as a DataFrame.

        The ``{source}`` placeholder in ``query`` resolves to ``table``, which is read from ``location``
        if given and from this warehouse otherwise.
        """
        definition = {
            "query": query,
            "table": table,
            "location": location and HadoopFolder(self.spark, location).location,
        }
        if self.folder.newest(f"{_VIEWS_DIR}/{view}") != json.dumps(definition):
            self.folder.publish(f"{_VIEWS_DIR}/{view}", json.dumps(definition))
        return self._register(view, **definition)

    def register_views(self) -> list[str]:
        """Register every table and published view as a temporary view of the same name, and return the names."""
        definitions = {
            name: {"query": "SELECT * FROM {source}", "table": name}
            for name in self.tables()
        }
        for view_dir in self.folder.glob(f"{_VIEWS_DIR}/*"):
            if definition_json := self.folder.newest(view_dir):
                definitions[view_dir.partition("/")[2]] = json.loads(definition_json)
        for view, definition in definitions.items():
            self._register(view, **definition)
        return list(definitions)

    def _register(
        self, view: str, query: str, table: str, location: str | None = None
    ) -> DataFrame:
        source = (Warehouse(self.spark, location) if location else self).relation(table)
        self.spark.sql(
            f"CREATE OR REPLACE TEMPORARY VIEW {quoted(view)} AS {query.replace('{source}', source)}"
        )
        return self.spark.table(quoted(view))

    def _relation(self, name: str) -> str:
        return "stored_" + uuid.uuid5(uuid.NAMESPACE_URL, f"{self.location}/{name}").hex

    def _load(
        self,
        name: str,
        df: DataFrame,
        kept: list[str],
        partition_by: Sequence[str] = (),
        notes: Mapping[str, Any] | None = None,
        check: Callable[[DataFrame], None] | None = None,
    ) -> DataFrame:
        """Write ``df`` and commit a manifest listing the new directories plus the existing ones in ``kept``.

        Args:
            partition_by: Partition columns.
            notes: Progress metadata to store in the manifest; see `notes`.
            check: Validation callback that receives the staged table and raises to abort the commit.
        """
        load_dir = f"{_LOAD_ID_KEY}={uuid.uuid4().hex}"
        # Much of the data is hex keys and hashes, which Zstandard halves in size and Snappy fails to compress.
        writer = df.write.option("compression", "zstd")
        writer.parquet(
            f"{self.location}/{name}/{load_dir}", partitionBy=list(partition_by) or None
        )
        manifest = {
            "schema": df.schema.jsonValue(),
            "partition_by": list(partition_by),
            "folders": kept + self._folders(name, load_dir, partition_by),
            "notes": dict(notes or {}),
        }
        snapshot_df = self._scan(name, manifest)
        if check is not None:
            check(snapshot_df)
        self.folder.publish(f"{name}/_manifests", json.dumps(manifest))
        if self.spark.catalog.tableExists(self._relation(name)):
            snapshot_df.createOrReplaceTempView(self._relation(name))
        return snapshot_df

    def _folders(
        self, name: str, load_dir: str, partition_by: Sequence[str]
    ) -> list[str]:
        pattern = "/".join(
            [escape_glob(name), load_dir, *[f"{column}=*" for column in partition_by]]
        )
        return [path.removeprefix(f"{name}/") for path in self.folder.glob(pattern)]

    def _manifest(self, name: str) -> dict[str, Any] | None:
        manifest_json = self.folder.newest(f"{name}/_manifests")
        return None if manifest_json is None else json.loads(manifest_json)

    @staticmethod
    def _schema(manifest: Mapping[str, Any]) -> StructType:
        return StructType.fromJson(manifest["schema"])

    def _scan(self, name: str, manifest: Mapping[str, Any]) -> DataFrame:
        schema = self._schema(manifest)
        if not manifest["folders"]:
            return self.spark.createDataFrame([], schema).limit(0)
        base_path = f"{self.location}/{name}"
        reader = self.spark.read.schema(
            StructType([*schema, StructField(_LOAD_ID_KEY, StringType())])
        )
        paths = [escape_glob(f"{base_path}/{folder}") for folder in manifest["folders"]]
        return (
            reader.option("basePath", base_path)
            .parquet(*paths)
            .selectExpr(*map(quoted, schema.names))
        )
