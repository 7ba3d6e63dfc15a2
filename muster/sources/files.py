"""Read and write small control files on any Hadoop-compatible file system. Not used for table data."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import SparkSession

_VERSION_FILE_PATTERN = re.compile(r"(\d+)\.json")


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class HadoopFolder:
    """A folder accessed through the session's Hadoop configuration. Paths are relative to this folder."""

    def __init__(self, spark: SparkSession, location: str):
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._utilities = getattr(spark._jvm, "org.apache.commons.io.IOUtils")
        root = self._new_path(str(location))
        self._system = root.getFileSystem(spark._jsc.hadoopConfiguration())
        self.location: str = self._system.makeQualified(root).toString().rstrip("/")

    def _path(self, relative_path: str):
        return self._new_path(f"{self.location}/{relative_path}")

    def exists(self, relative_path: str) -> bool:
        """Return whether a file or folder exists at the path."""
        return self._system.exists(self._path(relative_path))

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted paths that match a glob pattern."""
        statuses = (
            self._system.globStatus(
                self._new_path(f"{escape_glob(self.location)}/{pattern}")
            )
            or []
        )
        return sorted(
            status.getPath().toString().removeprefix(f"{self.location}/")
            for status in statuses
        )

    def signature(self, relative_path: str) -> str:
        """Return a fingerprint that changes when files under the path are added, removed or rewritten."""
        path = self._path(relative_path)
        summary = self._system.getContentSummary(path)
        modified_at = self._system.getFileStatus(path).getModificationTime()
        return f"{self.location}/{relative_path}: {summary.getFileCount()} files, {summary.getLength()} bytes, {modified_at}"

    def read_text(self, relative_path: str) -> str:
        """Read a file as UTF-8 text."""
        stream = self._system.open(self._path(relative_path))
        try:
            return bytes(self._utilities.toByteArray(stream)).decode()
        finally:
            stream.close()

    def create(self, relative_path: str, content: bytes) -> str:
        """Create a small file and return its location. Fails if the file already exists."""
        stream = self._system.create(self._path(relative_path), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        return f"{self.location}/{relative_path}"

    def _last_edition(self, versions_dir: str) -> int:
        file_names = (
            path.rpartition("/")[2]
            for path in self.glob(f"{escape_glob(versions_dir)}/*.json")
        )
        return max(
            (
                int(match[1])
                for name in file_names
                if (match := _VERSION_FILE_PATTERN.fullmatch(name))
            ),
            default=0,
        )

    def publish(self, versions_dir: str, text: str) -> str:
        """Write ``text`` as the next numbered JSON version in ``versions_dir`` and return its location.

        The file is written to a temporary path and then renamed, so readers never see a partial write.
        """
        temp_path = f"{versions_dir}/.draft-{uuid.uuid4().hex}"
        self.create(temp_path, text.encode())
        version_path = f"{versions_dir}/{self._last_edition(versions_dir) + 1:08d}.json"
        if not self._system.rename(self._path(temp_path), self._path(version_path)):
            raise OSError(f"Could not publish {self.location}/{version_path}.")
        return f"{self.location}/{version_path}"

    def newest(self, versions_dir: str) -> str | None:
        """Return the contents of the latest version in ``versions_dir``, or None if there are no versions."""
        version = self._last_edition(versions_dir)
        return self.read_text(f"{versions_dir}/{version:08d}.json") if version else None
