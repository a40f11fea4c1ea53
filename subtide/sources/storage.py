"""File operations that Spark's readers and writers do not provide, for any Hadoop-compatible file system."""

from __future__ import annotations

import os
from collections.abc import Iterator
from contextlib import closing
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from subtide.errors import WriteConflictError

NO_SUCCESS_MARKER = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}


def join(folder: str, *parts: str) -> str:
    """Join path components onto `folder`, which may be a plain path or a URI."""
    return "/".join([folder.rstrip("/"), *parts])


def path_and_ancestors(path: str) -> Iterator[str]:
    """Yield a path followed by its ancestors, nearest first."""
    while path:
        yield path
        path = path.rpartition("/")[0]


def path_of_uri(uri: str) -> str:
    """Normalize a file URI reported by Spark to the format of `StoragePath.absolute`."""
    return unquote(uri).replace(":///", ":/", 1)


class StoragePath:
    """A file or folder, accessed using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._text = path
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._text

    def absolute(self) -> str:
        """Return the fully qualified path, including its scheme, so it resolves identically in any session."""
        return self._fs.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def names(self) -> list[str]:
        """Return the sorted names of the folder's direct children, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )

    def read_text(self) -> str:
        with closing(self._fs.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, text: str) -> None:
        with closing(self._fs.create(self._path)) as stream:
            stream.write(bytearray(text.encode()))

    def create_text(self, text: str) -> bool:
        """Atomically create a text file. Return False, and change nothing, if it already exists."""
        temp_file = StoragePath(self._spark, f"{self}.{uuid4().hex}.pending")
        temp_file.write_text(text)
        try:
            if self._fs.getUri().getScheme() != "file":
                return not self.exists() and self._fs.rename(
                    temp_file._path, self._path
                )
            # A local rename would overwrite a concurrently created file, whereas a hard link fails.
            os.link(
                *(file.absolute().removeprefix("file:") for file in (temp_file, self))
            )
            return True
        except FileExistsError:
            return False
        finally:
            self._fs.delete(temp_file._path, False)

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def move_to(self, target: str) -> None:
        """Rename within one file system, to a path that does not exist yet."""
        destination = StoragePath(self._spark, target)
        if destination.exists() or not self._fs.rename(self._path, destination._path):
            raise WriteConflictError(f"cannot move {self} to {target}")


class ManagedFolder(StoragePath):
    """A uniquely named folder. No other writer uses it, so it is the only kind of path that is safe to delete."""

    def __init__(
        self, spark: SparkSession, parent: str, prefix: str, separator: str = "-"
    ):
        self.name = f"{prefix}{separator}{uuid4().hex}"
        super().__init__(spark, join(parent, self.name))

    def write_parquet(self, df: DataFrame, *partition_by: str) -> None:
        # No success marker is needed: nothing refers to this folder until the write has returned.
        df.write.options(**NO_SUCCESS_MARKER).partitionBy(*partition_by).parquet(
            str(self)
        )

    def remove(self) -> None:
        self._fs.delete(self._path, True)

    def remove_at_exit(self) -> None:
        """Register the folder for recursive deletion when the application exits."""
        self.make_folder()
        self._fs.deleteOnExit(self._path)
