"""File utilities for any Hadoop-compatible file system."""

import copy
import uuid

from pyspark.sql import SparkSession


class SharedPath:
    """A ``pathlib.Path``-style wrapper for a path on HDFS, an object store or a mounted disk."""

    def __init__(self, spark: SparkSession, path: str):
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._text = str(path).rstrip("/")
        self._path = self._path_class(self._text)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> "SharedPath":
        return self._on_same_system(f"{self._text}/{name}")

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def is_file(self) -> bool:
        return self._system.isFile(self._path)

    def is_mounted(self) -> bool:
        """Return whether the path is on a local or mounted file system rather than HDFS or an object store."""
        return self._system.getUri().getScheme() == "file"

    def names(self, missing_ok: bool = True) -> list[str]:
        """Return the sorted names of the entries in this directory."""
        if not self.exists():
            if missing_ok:
                return []
            raise FileNotFoundError(self._text)
        return sorted(
            entry.getPath().getName() for entry in self._system.listStatus(self._path)
        )

    def make_folder(self) -> None:
        self._system.mkdirs(self._path)

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, text: str) -> None:
        self.publish_bytes(text.encode())

    def publish_bytes(self, content: bytes) -> None:
        """Create the file atomically by writing and renaming a temporary file. The target must not exist."""
        temp_path = self._on_same_system(
            f"{self._path.getParent().toString()}/_draft-{uuid.uuid4().hex}"
        )
        stream = self._system.create(temp_path._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        temp_path.rename(self)

    def rename(self, target: "SharedPath") -> None:
        """Move this path to ``target``, which must not exist."""
        if target.exists():
            raise FileExistsError(str(target))
        if not self._system.rename(self._path, target._path):
            raise OSError(f"could not rename {self} to {target}")

    def remove(self) -> None:
        """Delete the path recursively. Use only on paths that the caller created."""
        self._system.delete(self._path, True)

    def _on_same_system(self, path: str) -> "SharedPath":
        new_path = copy.copy(self)
        new_path._text, new_path._path = path, self._path_class(path)
        return new_path
