"""Hadoop file system utilities for operations that Spark's readers and writers do not provide."""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark.sql import SparkSession


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of a path, independent of the working directory."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def plain_path(uri: str) -> str:
    """Normalize either of Spark's file URI formats to the same decoded path."""
    return unquote(uri).replace(":///", ":/", 1)


def literal(path: str) -> str:
    """Escape glob characters so that Spark's readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Return the names of a directory's direct children, or an empty list if it is missing."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    statuses = (
        file_system.listStatus(hadoop_path) if file_system.exists(hadoop_path) else []
    )
    if not statuses:
        return []
    paths = _java_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
    parent = paths[0].toString().rpartition("/")[0]
    # Fetch "{<parent>/a,<parent>/b}" in one Py4J call instead of making four calls per entry.
    listing = _java_class(spark, "org.apache.commons.lang3.ArrayUtils").toString(paths)
    return f",{listing[1:-1]}".split(f",{parent}/")[1:]


def total_size(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files under a directory, or 0 if it is missing."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    if not file_system.exists(hadoop_path):
        return 0
    return file_system.getContentSummary(hadoop_path).getLength()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    if not file_system.mkdirs(hadoop_path):
        raise OSError(f"cannot create {path}")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a short string to a new file. The file must not already exist."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = file_system.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def move(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a directory. The target path must not already exist."""
    file_system, source = _get_filesystem_and_path(spark, path)
    _, target = _get_filesystem_and_path(spark, new_path)
    if file_system.exists(target) or not file_system.rename(source, target):
        raise OSError(f"cannot move {path} to {new_path}")


def make_temporary_folder(spark: SparkSession, parent: str) -> str:
    """Create a unique temporary directory in ``parent``.

    Only the new directory is deleted when the application exits.
    """
    path = make_unique_folder(spark, parent, "adledger")
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    file_system.deleteOnExit(hadoop_path)
    return path


@contextmanager
def staging_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a unique staging directory in ``parent`` that Spark's readers ignore.

    Only the new directory is deleted when the context exits.
    """
    path = make_unique_folder(spark, parent, "_staging")
    try:
        yield path
    finally:
        file_system, hadoop_path = _get_filesystem_and_path(spark, path)
        file_system.delete(hadoop_path, True)


def make_unique_folder(spark: SparkSession, parent: str, prefix: str) -> str:
    """Create a directory named ``<prefix>-<uuid>`` in ``parent`` and return its path."""
    path = f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
    make_folder(spark, path)
    return path


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = _java_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _java_class(spark: SparkSession, name: str):
    return getattr(spark._jvm, name)
