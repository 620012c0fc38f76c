"""Small file-system helpers over Hadoop's FileSystem API.

They go through the session's Hadoop configuration, so the same code works
for local folders, HDFS and object stores.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return jpath.getFileSystem(conf), jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly inside a folder ([] if it is missing)."""
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(p))


def list_files(spark: SparkSession, path: str, suffix: str = "") -> list[str]:
    """Full paths of the files directly inside a folder, sorted by name."""
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return []
    out = [st.getPath().toString() for st in fs.listStatus(p)
           if st.isFile() and st.getPath().getName().endswith(suffix)]
    return sorted(out, key=lambda s: s.rsplit("/", 1)[-1])


def rename(spark: SparkSession, src: str, dst: str) -> None:
    fs, p = _fs_and_path(spark, src)
    jvm = spark.sparkContext._jvm
    if not fs.rename(p, jvm.org.apache.hadoop.fs.Path(dst)):
        raise OSError(f"could not move {src} to {dst}")


def delete_own(spark: SparkSession, path: str) -> None:
    """Delete a folder this process created in the same run."""
    fs, p = _fs_and_path(spark, path)
    fs.delete(p, True)


def mkdirs(spark: SparkSession, path: str) -> None:
    fs, p = _fs_and_path(spark, path)
    fs.mkdirs(p)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file (a marker or a parameter record)."""
    fs, p = _fs_and_path(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str:
    fs, p = _fs_and_path(spark, path)
    stream = fs.open(p)
    try:
        jvm = spark.sparkContext._jvm
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def qualified(spark: SparkSession, path: str) -> str:
    """The fully qualified form of a path (scheme included), as Spark reports it."""
    fs, p = _fs_and_path(spark, path)
    return fs.makeQualified(p).toString()


def create_text(spark: SparkSession, path: str, text: str) -> bool:
    """Write a small text file unless it exists; tells whether this call wrote it.

    It is written aside and then moved into place, so it is never seen in part.
    """
    if exists(spark, path):
        return False
    folder, name = path.rsplit("/", 1)
    aside = f"{folder}/.{name}-{uuid.uuid4().hex}"
    write_text(spark, aside, text)
    rename(spark, aside, path)
    return True


def modified(spark: SparkSession, path: str) -> int:
    """When a file was last changed, in milliseconds since 1970."""
    fs, p = _fs_and_path(spark, path)
    return fs.getFileStatus(p).getModificationTime()
