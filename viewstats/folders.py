"""Folders and small files on the work file system.

Jobs that keep state write every attempt to a new folder and commit it;
these helpers list folders, test for Spark's ``_SUCCESS`` commit marker and
write small manifests atomically (write under a temporary name, then
rename).  They use the Hadoop FileSystem of the session, so they work on
local disks, HDFS and object stores alike, and only touch metadata on the
driver.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

_SUCCESS = "_SUCCESS"


def attempt_token() -> str:
    """A short random name part that makes each write attempt's folder new."""
    return uuid.uuid4().hex[:8]


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty if missing)."""
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(jpath))


def write_small_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file from the driver (see ``write_small_file``)."""
    write_small_file(spark, path, text.encode("utf-8"))


def write_small_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file from the driver: to a temporary name first,
    then renamed into place, so readers see the whole file or none."""
    fs, jpath = _fs(spark, path)
    tmp = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}.{attempt_token()}.tmp")
    out = fs.create(tmp, False)
    out.write(bytearray(content))
    out.close()
    if fs.exists(jpath) or not fs.rename(tmp, jpath):
        raise OSError(f"could not commit {path}: it exists already")


def read_small_text(spark: SparkSession, path: str) -> str:
    fs, jpath = _fs(spark, path)
    stream = fs.open(jpath)
    try:
        return str(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def is_committed(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, f"{path}/{_SUCCESS}")
    return bool(fs.exists(jpath))
