"""Hadoop file system operations that DataFrame readers and writers do not provide."""

import re
import uuid

from pyspark import SparkContext
from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession | SparkContext, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths under `folder` that match the glob `pattern`."""
    fs, hadoop_path = _resolve_hadoop_path(spark, f"{escape_glob(folder)}/{pattern}")
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()
    )


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is an existing file rather than a folder or a glob pattern."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file, failing if it already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return stream.readAllBytes().decode()
    finally:
        stream.close()


class TemporaryFolder:
    """A randomly named temporary folder. This library never deletes any other path."""

    def __init__(self, spark_context: SparkContext, parent: str) -> None:
        self.path = f"{parent.rstrip('/')}/halfstar-{uuid.uuid4().hex}"
        self._system, self._location = _resolve_hadoop_path(spark_context, self.path)
        self._system.mkdirs(self._location)
        self._system.deleteOnExit(self._location)

    def remove(self) -> None:
        """Delete the folder now instead of when the application exits."""
        self._system.delete(self._location, True)
        self._system.cancelDeleteOnExit(self._location)
