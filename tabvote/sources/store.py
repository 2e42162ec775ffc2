"""Versioned result tables: upserts that never delete.

A table is a folder of versions ``v=00000001``, ``v=00000002`` ...; each write
makes a new complete version, so a failed or repeated write leaves earlier
versions intact and a reader always sees a whole version.  Listing uses the
Hadoop file system of the session, so the same code works on local disk,
HDFS or object stores.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PREFIX = "v="


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark._jsc.hadoopConfiguration()), hpath


def list_versions(spark: SparkSession, base: str, unfinished: bool = False) -> list[int]:
    """Numbers of the complete versions; with ``unfinished``, also of those a crash cut off."""
    fs, hpath = _fs(spark, base)
    if not fs.exists(hpath):
        return []
    out = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(PREFIX):
            if unfinished or fs.exists(status.getPath().suffix("/_SUCCESS")):
                out.append(int(name[len(PREFIX):]))
    return sorted(out)


def next_version_path(spark: SparkSession, base: str) -> str:
    """Path after the last version, complete or not, so an unfinished write blocks nothing."""
    taken = list_versions(spark, base, unfinished=True)
    return version_path(base, taken[-1] + 1 if taken else 1)


def version_path(base: str, version: int) -> str:
    return f"{base.rstrip('/')}/{PREFIX}{version:08d}"


def read_latest(spark: SparkSession, base: str) -> DataFrame | None:
    versions = list_versions(spark, base)
    if not versions:
        return None
    return spark.read.parquet(version_path(base, versions[-1]))


def write_version(spark: SparkSession, base: str, df: DataFrame,
                  partition_by: list[str] | None = None) -> str:
    path = next_version_path(spark, base)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def upsert(spark: SparkSession, base: str, rows: DataFrame, replace_cols: list[str],
           partition_by: list[str] | None = None) -> DataFrame:
    """Replace every stored row whose ``replace_cols`` values occur in ``rows``
    by ``rows``, keep the others, and write the result as a new version.

    Returns the new version read back.
    """
    current = read_latest(spark, base)
    if current is None:
        merged = rows
    else:
        keys = rows.select(*replace_cols).distinct()
        merged = current.join(keys, replace_cols, "left_anti").unionByName(rows)
    path = write_version(spark, base, merged, partition_by)
    return spark.read.parquet(path)


def append(spark: SparkSession, base: str, rows: DataFrame,
           partition_by: list[str] | None = None) -> DataFrame:
    """Add ``rows`` to the table as a new version (old rows kept)."""
    current = read_latest(spark, base)
    merged = rows if current is None else current.unionByName(rows, allowMissingColumns=True)
    path = write_version(spark, base, merged, partition_by)
    return spark.read.parquet(path)


def marker_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def write_marker(spark: SparkSession, path: str, text: str) -> None:
    spark.createDataFrame([(text,)], "value string").coalesce(1).write.mode(
        "errorifexists").text(path)


def read_markers(spark: SparkSession, base: str) -> list[str]:
    """Names of the sub-folders of ``base`` (used for progress markers)."""
    fs, hpath = _fs(spark, base)
    if not fs.exists(hpath):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory())


__all__ = ["read_latest", "write_version", "upsert", "append", "list_versions", "merge_latest",
           "newest_rows", "marker_exists", "write_marker", "read_markers"]


def latest_by_key(current: DataFrame, batch: DataFrame, key_cols: list[str],
                  order_cols: list[str]) -> DataFrame:
    """``current`` with every key of ``batch`` replaced by the row that is
    largest in ``order_cols`` among the stored row and the batch's rows."""
    cols = batch.columns
    value_cols = [c for c in cols if c not in key_cols]
    keys = batch.select(*key_cols).distinct()
    candidates = batch.unionByName(current.join(keys, key_cols, "left_semi").select(*cols))
    best = F.max(F.struct(*order_cols, *[c for c in value_cols if c not in order_cols]))
    winners = (candidates.groupBy(*key_cols).agg(best.alias("_m"))
               .select(*key_cols, *[F.col(f"_m.{c}").alias(c) for c in value_cols]))
    return current.select(*cols).join(keys, key_cols, "left_anti").unionByName(winners)


def merge_latest(spark: SparkSession, base: str, batch: DataFrame, key_cols: list[str],
                 order_cols: list[str]) -> DataFrame:
    """Keep, per key, the row that is largest in ``order_cols`` among the stored
    row and the batch's rows, and write the result as a new version.

    Applying the same batch again leaves the content unchanged, so a batch
    that is replayed after a failure does no harm.
    """
    current = read_latest(spark, base)
    if current is None:
        value_cols = [c for c in batch.columns if c not in key_cols]
        best = F.max(F.struct(*order_cols, *[c for c in value_cols if c not in order_cols]))
        merged = (batch.groupBy(*key_cols).agg(best.alias("_m"))
                  .select(*key_cols, *[F.col(f"_m.{c}").alias(c) for c in value_cols]))
    else:
        merged = latest_by_key(current, batch, key_cols, order_cols)
    path = write_version(spark, base, merged.select(*batch.columns))
    return spark.read.parquet(path)


def newest_rows(spark: SparkSession, base: str, key_cols: list[str]) -> DataFrame:
    """Rows of a table whose every version holds only the keys that changed: per key, the
    row of its newest version.  Storing a change thus leaves all other data unwritten."""
    paths = [version_path(base, v) for v in list_versions(spark, base)]
    rows = spark.read.option("basePath", base).parquet(*paths)
    values = [c for c in rows.columns if c not in (*key_cols, "v")]
    return (rows.groupBy(*key_cols).agg(F.max_by(F.struct(*values), "v").alias("_m"))
            .select(*key_cols, *[F.col(f"_m.{c}").alias(c) for c in values]))
