"""File-system checks on dataset folders, through the session's Hadoop configuration.

Writers mark a complete dataset with a ``_SUCCESS`` file; a folder without it is a
write that stopped part-way and must not be read as a finished layer.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when the dataset folder was written to the end."""
    return path_exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def require_complete(spark: SparkSession, path: str, what: str) -> None:
    if not is_complete(spark, path):
        raise FileNotFoundError(f"{what} is missing or incomplete: {path}")


def list_folders(spark: SparkSession, path: str, prefix: str) -> list[str]:
    """What follows ``prefix`` in the names of the folders directly below ``path``."""
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return []
    names = [f.getPath().getName() for f in fs.listStatus(hpath) if f.isDirectory()]
    return [n[len(prefix) :] for n in names if n.startswith(prefix)]
