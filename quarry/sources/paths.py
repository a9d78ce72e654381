"""Small file-system queries through the cluster's Hadoop file system.

They work for any URI Spark can write to (local, HDFS, object stores), so a
job can check what it wrote without assuming a local disk.
"""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists."""
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def data_files(spark: SparkSession, path: str) -> list[str]:
    """Names of the data files directly inside ``path`` (markers and hidden files excluded)."""
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return []
    names = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if status.isFile() and not name.startswith(("_", ".")):
            names.append(name)
    return sorted(names)


def sizes(spark: SparkSession, path: str) -> dict[str, int]:
    """Byte size of each data file directly inside ``path``."""
    fs, hpath = _fs_and_path(spark, path)
    out = {}
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if status.isFile() and not name.startswith(("_", ".")):
            out[name] = int(status.getLen())
    return out


def subfolders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly inside ``path`` (hidden ones excluded)."""
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(hpath)
                  if s.isDirectory() and not s.getPath().getName().startswith(("_", ".")))


def committed(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to ``path`` finished its job commit (success marker present)."""
    return exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def read_text(spark: SparkSession, path: str) -> str:
    """The text of one small file."""
    fs, hpath = _fs_and_path(spark, path)
    stream = fs.open(hpath)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str) -> bool:
    """Write a small new file; False, with nothing written, when it exists already."""
    fs, hpath = _fs_and_path(spark, path)
    try:
        stream = fs.create(hpath, False)
    except Py4JJavaError:
        if fs.exists(hpath):
            return False
        raise
    try:
        stream.write(bytearray(text.encode("utf-8")))
    finally:
        stream.close()
    return True


def expect_files(spark: SparkSession, path: str, count: int) -> None:
    """Fail when ``path`` does not hold exactly ``count`` data files."""
    found = len(data_files(spark, path))
    if found != count:
        raise RuntimeError(f"{path} holds {found} data files, {count} required")
