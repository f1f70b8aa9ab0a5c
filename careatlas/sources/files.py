"""File operations built on the Hadoop FileSystem API, so they work on any storage Spark can read."""

import json
from typing import Any

from pyspark.sql import SparkSession


class Files:
    """Wrapper around the Hadoop FileSystem for ``location``."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(location).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def is_folder(self, path: str) -> bool:
        return (
            self.exists(path) and self._fs.getFileStatus(self._path(path)).isDirectory()
        )

    def names(self, folder: str) -> list[str]:
        """Return the sorted entry names directly under ``folder``, or an empty list if it doesn't exist."""
        if not self.exists(folder):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._fs.listStatus(self._path(folder))
        )

    def uri(self, path: str) -> str:
        """Return the fully qualified URI of ``path``, including the scheme, so any process can resolve it."""
        return self._fs.makeQualified(self._path(path)).toUri().toASCIIString()

    def version(self, path: str) -> str:
        """Return a version identifier (URI and modification time) that changes when ``path`` is rewritten."""
        return f"{self.uri(path)}@{self._fs.getFileStatus(self._path(path)).getModificationTime()}"

    def remove(self, folder: str) -> None:
        """Recursively delete a working folder created by this run."""
        self._fs.delete(self._path(folder), True)

    def remove_at_exit(self, folder: str) -> None:
        """Mark a working folder created by this run for deletion when the application exits."""
        self._fs.deleteOnExit(self._path(folder))

    def write_json(self, path: str, record: Any) -> None:
        self.write_bytes(
            path, json.dumps(record, indent=2, ensure_ascii=False).encode()
        )

    def write_bytes(self, path: str, content: bytes) -> None:
        stream = self._fs.create(self._path(path), True)
        try:
            stream.write(content)
        finally:
            stream.close()

    def read_json(self, path: str) -> Any:
        return json.loads(self.read_bytes(path))

    def read_bytes(self, path: str) -> bytes:
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()
