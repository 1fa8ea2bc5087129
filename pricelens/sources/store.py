"""Tables that are replaced as a whole, and the log of their versions.

A table's root folder has a log, ``_commits``, with one small file for each
version.  It says where the version's files lie and what was noted about it.
The files are written first.  The commit then appears in one step, so a
reader finds the version before it or the new one, never a mix and never
nothing.  A commit's number can be taken only once: of two writers that start
from one version, the second is told so by ``TableChanged``.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

COMMITS = "_commits"


class TableChanged(Exception):
    """Someone else committed a version since the one that a change was made from."""


@dataclass(frozen=True)
class Version:
    number: int
    content: Any


def overwrite(df: DataFrame, path: str) -> None:
    """Replace the table at ``path`` (a rerun is safe)."""
    df.write.mode("overwrite").parquet(path)


def _hadoop_fs(spark: SparkSession, path: str):
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration()), jpath


def latest(spark: SparkSession, root: str) -> Version | None:
    """The current version of the table at ``root``, or None before the first."""
    fs, log = _hadoop_fs(spark, f"{root}/{COMMITS}")
    if not fs.exists(log):
        return None
    numbers = [int(name) for status in fs.listStatus(log) if (name := status.getPath().getName()).isdigit()]
    if not numbers:
        return None
    stream = fs.open(_hadoop_fs(spark, f"{root}/{COMMITS}/{max(numbers):012d}")[1])
    try:
        text = spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()
    return Version(max(numbers), json.loads(text))


def commit(spark: SparkSession, root: str, content: Any, base: Version | None) -> Version:
    """Make ``content`` the version after ``base``; TableChanged if there is one already."""
    number = base.number + 1 if base else 1
    fs, draft = _hadoop_fs(spark, f"{root}/{COMMITS}/_{uuid.uuid4().hex}")
    out = fs.create(draft, True)
    out.write(bytearray(json.dumps(content).encode()))
    out.close()
    hadoop = spark._jvm.org.apache.hadoop.fs
    files = hadoop.FileContext.getFileContext(fs.getUri(), spark._jsc.hadoopConfiguration())
    never_over_another = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 0)
    try:
        files.rename(draft, _hadoop_fs(spark, f"{root}/{COMMITS}/{number:012d}")[1], never_over_another)
    except Py4JJavaError as error:
        fs.delete(draft, False)
        if "FileAlreadyExists" in error.java_exception.getClass().getName():
            raise TableChanged(f"{root} has a version {number} already") from error
        raise
    return Version(number, content)


def replace(spark: SparkSession, root: str, content: Any) -> Version:
    """Make ``content`` the current version, whatever was there before."""
    while True:
        try:
            return commit(spark, root, content, latest(spark, root))
        except TableChanged:  # another one replaced it just now; the last one stays
            continue


def publish_version(spark: SparkSession, df: DataFrame, root: str,
                    write: Callable[[DataFrame, str], None] = overwrite) -> str:
    """Write ``df`` as a new version of the table at ``root``, by ``write(df, path)``, and return its folder."""
    folder = f"v={uuid.uuid4().hex}"
    write(df, f"{root}/{folder}")
    replace(spark, root, folder)
    return f"{root}/{folder}"


def current_version(spark: SparkSession, root: str) -> str:
    """The folder of the table's current version."""
    version = latest(spark, root)
    if version is None:
        raise FileNotFoundError(f"no published version under {root}")
    return f"{root}/{version.content}"


def read_current(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(current_version(spark, root))
