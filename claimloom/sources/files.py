"""Hadoop FileSystem helpers for operations that Spark's readers do not cover."""

import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark import SparkContext

# Makes S3 reject the upload if the object already exists when the upload completes.
_S3_CONDITIONAL_CREATE_OPTION = "fs.option.create.conditional.overwrite"


def _write_and_close(stream: JavaObject, text: str) -> None:
    try:
        stream.write(text.encode())
    finally:
        stream.close()


class Folder:
    """A directory on local disk, HDFS or an object store."""

    def __init__(self, spark_context: SparkContext, location: str) -> None:
        self.location = location.rstrip("/")
        self._new_path = spark_context._jvm.org.apache.hadoop.fs.Path
        self._root = self._new_path(self.location)
        self._files = self._root.getFileSystem(spark_context._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The fully qualified URI of the directory, including its scheme."""
        return self._files.makeQualified(self._root).toString()

    def exists(self, name: str) -> bool:
        """Return whether the directory contains an entry with this name."""
        return self._files.exists(self._new_path(self._root, name))

    def names(self) -> list[str]:
        """Return the names of all entries, or an empty list if the directory does not exist."""
        if not self._files.exists(self._root):
            return []
        return [
            status.getPath().getName() for status in self._files.listStatus(self._root)
        ]

    def size_of(self, name: str) -> int:
        """Return the total size of a file or subdirectory in bytes."""
        return self._files.getContentSummary(
            self._new_path(self._root, name)
        ).getLength()

    def mean_file_size(self, name: str) -> float:
        """Return the mean size of a subdirectory's files in bytes."""
        summary = self._files.getContentSummary(self._new_path(self._root, name))
        return summary.getLength() / max(summary.getFileCount(), 1)

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._files.open(self._new_path(self._root, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> bool:
        """Atomically create a small file. Return False, changing nothing, if it already exists.

        Only one concurrent writer can create a given file. This is enforced by a conditional
        upload on object stores, a hard link on local disk, and a rename on HDFS.
        """
        target_path = self._new_path(self._root, name)
        scheme = self._files.getUri().getScheme()
        if scheme in ("s3a", "gs"):
            builder = self._files.createFile(target_path).overwrite(False).recursive()
            builder = (
                builder.must(_S3_CONDITIONAL_CREATE_OPTION, True)
                if scheme == "s3a"
                else builder
            )
            try:
                _write_and_close(builder.build(), text)
            except Py4JJavaError:
                if not self.exists(name):
                    raise
                return self.read_text(name) == text
            return True

        temp_path = self._new_path(self._root, f".draft-{uuid.uuid4().hex}")
        _write_and_close(self._files.create(temp_path, False), text)
        try:
            if scheme != "file":
                return not self._files.exists(target_path) and self._files.rename(
                    temp_path, target_path
                )
            os.link(
                *(
                    self._files.makeQualified(p).toUri().getPath()
                    for p in (temp_path, target_path)
                )
            )
            return True
        except FileExistsError:
            return False
        finally:
            self._files.delete(temp_path, False)

    def _make_child(self, prefix: str) -> JavaObject:
        subdir = self._new_path(self._root, f"{prefix}-{uuid.uuid4().hex}")
        self._files.mkdirs(subdir)
        return subdir

    def child_until_exit(self, prefix: str) -> str:
        """Create a uniquely named subdirectory that is deleted when the application exits."""
        subdir = self._make_child(prefix)
        self._files.deleteOnExit(subdir)
        return subdir.toString()

    @contextmanager
    def temporary_child(self, prefix: str) -> Iterator[str]:
        """Create a uniquely named subdirectory that is deleted when the context exits."""
        subdir = self._make_child(prefix)
        try:
            yield subdir.toString()
        finally:
            self._files.delete(subdir, True)
