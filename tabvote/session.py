"""Spark session and shared-storage helpers.

Jobs write intermediate and result tables under the shared folder named by
``spark.checkpoint.dir``.  A cluster sets that folder; only when it is unset
(for example in a test session) does :func:`ensure_checkpoint_dir` pick one.
"""

from __future__ import annotations

import os
import shutil
import tempfile
import threading
import uuid

from pyspark.sql import SparkSession

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


def get_session(master: str | None = None, shuffle_partitions: int | None = None,
                app_name: str = "tabvote") -> SparkSession:
    """Return the active session, creating one with the library's defaults."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in SESSION_DEFAULTS.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Reads ``spark.checkpoint.dir`` from the session; sets a fresh local one
    only when the session has none.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        configured = tempfile.mkdtemp(prefix="tabvote-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def work_root(spark: SparkSession) -> str:
    """Root of the library's tables inside the shared checkpoint folder."""
    return ensure_checkpoint_dir(spark).rstrip("/") + "/tabvote"


def fresh_dir(spark: SparkSession, *parts: str) -> str:
    """A new, unique folder path under the library's root (not yet created)."""
    return "/".join([work_root(spark), *parts, uuid.uuid4().hex])


_SHIPPED: set[int] = set()
_SHIPPING = threading.Lock()   # fits run in several threads, and Spark takes a file name once


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on the executors' Python workers.

    Zips the package once per Spark context and adds it with ``addPyFile``
    (what ``spark-submit --py-files`` does), for sessions started without it.
    """
    with _SHIPPING:
        sc = spark.sparkContext
        if id(sc) in _SHIPPED:
            return
        package_dir = os.path.dirname(os.path.abspath(__file__))
        staging = tempfile.mkdtemp(prefix="tabvote-pkg-")
        archive = shutil.make_archive(os.path.join(staging, "tabvote"), "zip",
                                      root_dir=os.path.dirname(package_dir), base_dir="tabvote")
        sc.addPyFile(archive)
        _SHIPPED.add(id(sc))
