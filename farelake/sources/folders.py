"""Folder operations for any Hadoop-compatible file system."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Config key and default for the file system schemes that support atomic folder renames.
ATOMIC_RENAMES_SETTING = "spark.farelake.atomicRenameSchemes"
_DEFAULT_ATOMIC_RENAME_SCHEMES = "file,hdfs,viewfs,webhdfs,swebhdfs"


class Folder:
    """A Hadoop path wrapper for file operations that Spark's readers and writers do not cover."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
        self._files = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._files.makeQualified(hadoop_path)
        self.path: str = self._path.toString()

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    def __repr__(self) -> str:
        return f"Folder({self.path!r})"

    @property
    def name(self) -> str:
        return self.path.rsplit("/", 1)[-1]

    def fresh(self, prefix: str) -> Folder:
        """Return a unique child path whose name starts with `prefix`."""
        return self / f"{prefix}-{uuid.uuid4().hex}"

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def has(self, name: str) -> bool:
        return self._files.exists(self._path.suffix(f"/{name}"))

    def modified_at(self) -> float:
        """Return the time an entry was last added or removed, in seconds since the Unix epoch."""
        return self._files.getFileStatus(self._path).getModificationTime() / 1000

    def create(self) -> None:
        """Create the folder and its parents if they do not exist."""
        self._files.mkdirs(self._path)

    def delete(self) -> None:
        """Delete the folder recursively if it exists."""
        self._files.delete(self._path, True)

    def names(self, prefix: str = "") -> list[str]:
        """Return the sorted names of the entries that start with `prefix`."""
        if not self.exists():
            return []
        entries = (
            status.getPath().getName() for status in self._files.listStatus(self._path)
        )
        return sorted(name for name in entries if name.startswith(prefix))

    def write_text(self, name: str, text: str) -> None:
        """Write a small text file, failing if it already exists."""
        stream = self._files.create((self / name)._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_text(self, name: str) -> str:
        stream = self._files.open((self / name)._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def require_atomic_renames(self) -> None:
        """Raise `ValueError` unless the file system is listed as supporting atomic renames.

        Object stores rename by copying, so two concurrent writers could both appear to succeed.
        """
        scheme = self.path.split(":", 1)[0]
        if scheme not in self.spark.conf.get(
            ATOMIC_RENAMES_SETTING, _DEFAULT_ATOMIC_RENAME_SCHEMES
        ).split(","):
            raise ValueError(
                f"Tables need atomic folder renames. If {scheme} has them, add it to "
                f"{ATOMIC_RENAMES_SETTING}; otherwise store {self.path} elsewhere"
            )

    def rename_if_free(self, target: Folder) -> bool:
        """Atomically rename this folder to `target`, returning False if it already exists.

        Exactly one of several concurrent renames to the same target succeeds.
        """
        if target.exists():
            return False
        self._files.mkdirs(target._path.getParent())
        if not self._files.rename(self._path, target._path):
            if target.exists():
                return False
            raise OSError(f"Could not rename {self.path} to {target.path}")
        # If the target was created concurrently, the rename moves the source inside it. Undo that.
        nested = target / self._path.getName()
        if nested.exists():
            self._files.rename(nested._path, self._path)
            return False
        return True
