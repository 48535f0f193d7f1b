"""Small file-system helpers over the Hadoop FileSystem API of the session.

They work on any file system Spark can write to (local, HDFS, object stores), so
published tables and markers live wherever the cluster's shared folder is.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class FileInfo:
    path: str
    size: int
    modified_ms: int
    is_dir: bool


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return jpath.getFileSystem(conf), jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p))


def list_dir(spark: SparkSession, path: str) -> list[FileInfo]:
    """Entries directly under a folder; empty when it does not exist."""
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        out.append(
            FileInfo(
                path=st.getPath().toString(),
                size=int(st.getLen()),
                modified_ms=int(st.getModificationTime()),
                is_dir=bool(st.isDirectory()),
            )
        )
    return sorted(out, key=lambda f: f.path)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small file, failing if it already exists."""
    fs, p = _fs_and_path(spark, path)
    out = fs.create(p, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a folder this process created earlier in the same run."""
    fs, p = _fs_and_path(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def qualify(spark: SparkSession, path: str) -> str:
    """Fully qualified form of a path, as Spark reports file paths."""
    fs, p = _fs_and_path(spark, path)
    return str(fs.makeQualified(p).toString())
