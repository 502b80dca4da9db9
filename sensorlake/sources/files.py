"""Utilities for small metadata files, using the Hadoop FileSystem that Spark resolves for a path."""

import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted, non-hidden names in a folder, or an empty list if it doesn't exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    paths = _java_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        fs.listStatus(hadoop_path)
    )
    # Join the paths into one string in the JVM to avoid several Py4J calls per name.
    path_seq = _java_class(
        spark, "scala.collection.immutable.ArraySeq"
    ).unsafeWrapArray(paths)
    listing = path_seq.mkString("\n")
    names = (path.rpartition("/")[2] for path in listing.splitlines())
    return sorted(name for name in names if not name.startswith((".", "_")))


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def absolute_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, which is independent of the working directory."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of a folder's contents."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file into a string."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return stream.readAllBytes().decode()
    finally:
        stream.close()


def create_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Create a text file atomically by renaming a temp file. Never overwrites an existing file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    _, temp_path = _get_filesystem_and_path(
        spark, f"{path.rpartition('/')[0]}/.{uuid.uuid4().hex}"
    )
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(f"another writer has created {path}")


def _get_filesystem_and_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = _java_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _java_class(spark: SparkSession, name: str):
    return getattr(spark._jvm, name)
