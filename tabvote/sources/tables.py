"""Reading the input tables and broadcasting small dimension tables safely."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# A dimension table is broadcast only below this many rows; above it the
# join is left to the planner (sort-merge or shuffled hash).
BROADCAST_MAX_ROWS = 200_000


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One input table, stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def checked_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Broadcast ``df`` only after counting it below ``max_rows``."""
    n = df.count()
    return F.broadcast(df) if n <= max_rows else df


def dataset_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    """The dataset dictionary with its class count, broadcast when small.

    Columns: dataset, n_features, n_classes, class_names, feature_names.
    """
    ds = read_table(spark, folder, "datasets").select(
        "dataset",
        F.col("n_features").cast("int").alias("n_features"),
        F.size("class_names").cast("int").alias("n_classes"),
        "class_names",
        "feature_names",
    )
    return checked_broadcast(ds)


def dictionary_bounds(datasets: DataFrame) -> tuple[int, int]:
    """Largest feature count and class count over the dictionary."""
    row = datasets.agg(F.max("n_features").alias("d"), F.max("n_classes").alias("c")).first()
    return int(row["d"] or 0), int(row["c"] or 0)


def read_stream(spark: SparkSession, folder: str, name: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """``<folder>/<name>.parquet`` as a file stream with the table's schema.

    A table stored as one file is matched by a one-name glob (a file stream
    needs a folder or a pattern); a folder of files streams file by file.
    """
    path = f"{folder.rstrip('/')}/{name}.parquet"
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    source = path if fs.getFileStatus(hpath).isDirectory() else \
        f"{folder.rstrip('/')}/{{{name}.parquet}}"
    return reader.parquet(source)
