"""Opening files from Python workers under the addresses that Spark uses."""

from __future__ import annotations

import re

from pyarrow import fs
from pyspark.sql import SparkSession


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` with its scheme; one without any lies in the cluster's default file system, as for Spark's own writers."""
    if ":/" in path:
        return path
    default = spark.sparkContext._jsc.hadoopConfiguration().get("fs.defaultFS", "file:///")
    return path if default.startswith("file:") else default.rstrip("/") + "/" + path.lstrip("/")


def file_store(uri: str) -> tuple[fs.FileSystem, str]:
    """The Arrow file system of an address, and the path in it."""
    if ":/" not in uri:
        return fs.LocalFileSystem(), uri
    return fs.FileSystem.from_uri(re.sub("^file:/+", "file:///", re.sub("^s3[an]:", "s3:", uri)))
