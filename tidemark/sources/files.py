"""A few file operations on any file system that Spark can reach, for the small files beside an archive."""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def _at(spark: SparkSession, path: str):
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark._jsc.hadoopConfiguration()), where


def create(spark: SparkSession, path: str, text: str, *, replace: bool = False) -> bool:
    """Write a small text file; False if it exists already and may not be replaced.

    Of several programs that create the same file, one succeeds, on file systems that create files atomically.
    """
    fs, where = _at(spark, path)
    try:
        out = fs.create(where, replace)
    except Py4JJavaError as e:
        if "AlreadyExists" in e.java_exception.getClass().getName():
            return False
        raise
    try:
        out.write(bytearray(text.encode()))
    finally:
        out.close()
    return True


def read_text(spark: SparkSession, path: str) -> str:
    fs, where = _at(spark, path)
    source = fs.open(where)
    try:
        return bytes(source.readAllBytes()).decode()
    finally:
        source.close()


def exists(spark: SparkSession, path: str) -> bool:
    fs, where = _at(spark, path)
    return fs.exists(where)


def listing(spark: SparkSession, folder: str) -> dict[str, int]:
    """Names in a folder with their modification times in milliseconds; empty if there is no such folder."""
    fs, where = _at(spark, folder)
    if not fs.exists(where):
        return {}
    return {s.getPath().getName(): s.getModificationTime() for s in fs.listStatus(where)}


def branch(spark: SparkSession, root: str) -> list[str]:
    """Names of the ``name=value`` folders between ``root`` and the first file found below them; empty if there is none.

    Looks into no more folders than it takes to find that file, so a large tree costs as little as a small one.
    """
    fs, where = _at(spark, root)

    def look(folder, names: list[str]) -> list[str]:
        entries = fs.listStatusIterator(folder)
        while entries.hasNext():
            entry = entries.next()
            name = entry.getPath().getName()
            if name[0] in "_.":
                continue
            if not entry.isDirectory():
                if names:
                    return names
            elif "=" in name and (found := look(entry.getPath(), [*names, name.split("=")[0]])):
                return found
        return []

    return look(where, []) if fs.exists(where) else []


def contents(spark: SparkSession, folder: str) -> list[int]:
    """Number of files under a folder, and their bytes."""
    fs, where = _at(spark, folder)
    if not fs.exists(where):
        return [0, 0]
    summary = fs.getContentSummary(where)
    return [summary.getFileCount(), summary.getLength()]


def remove(spark: SparkSession, folder: str) -> None:
    """Remove a folder with all it holds. Only for folders that the caller has made itself."""
    fs, where = _at(spark, folder)
    fs.delete(where, True)
