"""File system helpers backed by the Hadoop file system that Spark is configured with."""

import time
from collections.abc import Sequence
from contextlib import closing

from pyspark.sql import SparkSession


def _resolve(spark: SparkSession, location: str):
    # Use getattr because dotted access would make one JVM call per segment of the class name.
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def is_file(spark: SparkSession, location: str) -> bool:
    """Return whether the location exists and is a file rather than a folder."""
    file_system, path = _resolve(spark, location)
    return file_system.isFile(path)


def matching_names(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted relative paths matching a glob pattern, or an empty list if the folder does not exist."""
    file_system, path = _resolve(spark, f"{folder}/{pattern}")
    depth = pattern.count("/") + 1
    matches = (
        status.getPath().toString() for status in file_system.globStatus(path) or []
    )
    return sorted("/".join(location.split("/")[-depth:]) for location in matches)


def write_text(spark: SparkSession, location: str, text: str) -> None:
    """Write a small text file, failing if it already exists."""
    file_system, path = _resolve(spark, location)
    with closing(file_system.create(path, False)) as stream:
        stream.write(text.encode())


def read_text(spark: SparkSession, location: str) -> str:
    """Read a small text file into a string."""
    file_system, path = _resolve(spark, location)
    with closing(file_system.open(path)) as stream:
        return stream.readAllBytes().decode()


def remove_folder(spark: SparkSession, folder: str) -> None:
    """Recursively delete a folder created by the current job."""
    file_system, path = _resolve(spark, folder)
    file_system.delete(path, True)


def stamp_in_order(spark: SparkSession, files: Sequence[str]) -> bool:
    """Set increasing modification times ending now, and return whether the file system preserved them."""
    for mtime_seconds, location in enumerate(files, int(time.time()) - len(files)):
        file_system, path = _resolve(spark, location)
        file_system.setTimes(path, 1000 * mtime_seconds, -1)
        if (
            file_system.getFileStatus(path).getModificationTime()
            != 1000 * mtime_seconds
        ):
            return False
    return True
