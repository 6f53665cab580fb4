"""File system operations that Spark's readers and writers do not provide.

These use the Hadoop FileSystem API, so they work on any storage the session can read.
"""

import uuid

from pyspark.sql import SparkSession


class FileStore:
    """Wrapper around the Hadoop file system that contains ``root``."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._system = self._path(root).getFileSystem(hadoop_conf)

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def names_in(self, directory: str) -> list[str]:
        """Return a directory's sorted entry names, or an empty list if it does not exist."""
        if not self.exists(directory):
            return []
        entries = self._system.listStatus(self._path(directory))
        return sorted(entry.getPath().getName() for entry in entries)

    def matching(self, pattern: str) -> list[str]:
        """Return the sorted paths matching a ``*`` glob, preserving the pattern's path prefix."""
        base_dir = pattern[: pattern.index("*")].rpartition("/")[0]
        depth = pattern.count("/") - base_dir.count("/")
        entries = self._system.globStatus(self._path(pattern)) or []
        relative_parts = (
            entry.getPath().toString().split("/")[-depth:] for entry in entries
        )
        return sorted("/".join([base_dir, *parts]) for parts in relative_parts)

    def data_files(self, directory: str) -> dict[str, int]:
        """Return the size in bytes of each Parquet file in a directory, keyed by file name."""
        entries = self._system.globStatus(self._path(f"{directory}/part-*")) or []
        return {entry.getPath().getName(): entry.getLen() for entry in entries}

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Create a text file atomically by writing a temporary file and renaming it."""
        parent_dir = path.rpartition("/")[0]
        temp_path = f"{parent_dir}/.draft-{uuid.uuid4().hex}"
        stream = self._system.create(self._path(temp_path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_path, path)

    def move(self, source: str, target: str) -> None:
        """Move a file or directory to ``target``, which must not already exist."""
        destination = self._path(target)
        if self._system.exists(destination):
            raise FileExistsError(target)
        self._system.mkdirs(destination.getParent())
        if not self._system.rename(self._path(source), destination):
            raise OSError(f"Could not move {source} to {target}.")
