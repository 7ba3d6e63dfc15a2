"""Publish and read JSON documents for dashboards.

The storage format is the same regardless of size: executors write each result as JSON Lines, and a small
versioned manifest lists the part files in order.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame

from muster.session import run_concurrently
from muster.sources.files import escape_glob
from muster.sources.warehouse import MissingTableError, Warehouse


def publish_document(
    warehouse: Warehouse,
    name: str,
    results: Mapping[str, DataFrame],
    timestamp: datetime,
) -> str:
    """Publish a new document version that fully replaces the previous one, and return its manifest's location.

    The manifest contains ``extraction_type``, ``timestamp`` and, under ``data``, the part files of each
    named result, relative to the warehouse. The files preserve the row order of the result's DataFrame.
    """
    document_dir = f"documents/{name}"

    def write_result(df: DataFrame) -> list[str]:
        folder = f"{document_dir}/lists/{uuid.uuid4().hex}"
        df.write.json(f"{warehouse.location}/{folder}", ignoreNullFields=False)
        # Part numbers can exceed their zero padding, so sort by length to keep them in numeric order.
        return sorted(warehouse.folder.glob(f"{escape_glob(folder)}/part-*"), key=len)

    files_by_result = dict(
        zip(results, run_concurrently(warehouse.spark, write_result, results.values()))
    )
    manifest = {
        "extraction_type": name,
        "timestamp": timestamp.isoformat(),
        "data": files_by_result,
    }
    return warehouse.folder.publish(document_dir, json.dumps(manifest))


def read_document(warehouse: Warehouse, name: str) -> dict[str, Any]:
    """Read the latest version of a document in dashboard format, with each named result as a list of objects."""
    manifest_json = warehouse.folder.newest(f"documents/{name}")
    if manifest_json is None:
        raise MissingTableError(f"No document {name} in {warehouse.location}.")

    def read_rows(files: list[str]) -> list[dict]:
        return [
            json.loads(line)
            for file in files
            for line in warehouse.folder.read_text(file).split("\n")
            if line
        ]

    manifest = json.loads(manifest_json)
    return manifest | {
        "data": {key: read_rows(files) for key, files in manifest["data"].items()}
    }
