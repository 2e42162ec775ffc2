"""Inputs shared by the specimen jobs: the dictionary, valid rows, splits and
scaled features."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabvote.operators.ordering import shuffle_split, shuffled_split
from tabvote.operators.scaling import apply_standardizer, fit_standardizer
from tabvote.operators.validate import valid_specimens
from tabvote.session import ensure_checkpoint_dir
from tabvote.sources.tables import dataset_dictionary, dictionary_bounds, read_table


@dataclass
class SpecimenInputs:
    datasets: DataFrame
    specimens: DataFrame
    width: int       # largest feature count in the dictionary
    max_classes: int  # largest class count in the dictionary

    def valid(self) -> DataFrame:
        return valid_specimens(self.specimens, self.datasets)


def specimen_inputs(spark: SparkSession, folder: str) -> SpecimenInputs:
    datasets = dataset_dictionary(spark, folder)
    width, max_classes = dictionary_bounds(datasets)
    return SpecimenInputs(datasets, read_table(spark, folder, "specimens"), width, max_classes)


def standardized_valid(inp: SpecimenInputs) -> DataFrame:
    """Valid rows standardized with statistics over all valid rows of their dataset."""
    valid = inp.valid()
    stats = fit_standardizer(valid, ["dataset"], inp.width)
    return apply_standardizer(valid, stats, ["dataset"], inp.width)


def split_valid(inp: SpecimenInputs, seed=42, train_ratio=0.8) -> DataFrame:
    """Valid rows with split ('train' for the first floor(n*ratio) in shuffle order)."""
    ensure_checkpoint_dir(inp.specimens.sparkSession)
    return shuffled_split(inp.valid(), seed, train_ratio)


def placed_valid(inp: SpecimenInputs, seed=42, train_ratio=0.8) -> DataFrame:
    """:func:`split_valid` with each row's position ``pos`` and the dataset's size ``n``,
    for which the rows are sorted."""
    return shuffle_split(inp.valid(), seed, train_ratio)


def standardize_by_train(rows: DataFrame, width: int) -> tuple[DataFrame, DataFrame]:
    """Rows (with ``split``) scaled by their dataset's train rows, and the statistics.

    The statistics, one row per dataset, are computed once and kept as a local
    table, so a saved copy scales later rows to exactly the same values.
    """
    stats = fit_standardizer(rows.filter(F.col("split") == "train"), ["dataset"], width)
    stats = rows.sparkSession.createDataFrame(stats.collect(), stats.schema)
    return apply_standardizer(rows, stats, ["dataset"], width), stats


def train_standardized(inp: SpecimenInputs, seed=42, train_ratio=0.8,
                       split: DataFrame | None = None) -> DataFrame:
    """Valid rows with their split, standardized with train-only statistics."""
    rows = split if split is not None else split_valid(inp, seed, train_ratio)
    stats = fit_standardizer(rows.filter(F.col("split") == "train"), ["dataset"], inp.width)
    return apply_standardizer(rows, stats, ["dataset"], inp.width)


# DuckDB text shared by the statements that check the specimen jobs: the
# dictionary with class counts, and the valid rows.
VALID_ROWS_SQL = """
ds AS (
  SELECT dataset, n_features, len(class_names) AS n_classes, class_names, feature_names
  FROM datasets),
valid AS (
  SELECT s.*, ds.n_features, ds.n_classes
  FROM specimens s JOIN ds USING (dataset)
  WHERE s.features IS NOT NULL
    AND len(list_filter(s.features, lambda x: x IS NULL OR isnan(x))) = 0
    AND len(s.features) = ds.n_features
    AND s.label IS NOT NULL AND s.label >= 0 AND s.label < ds.n_classes)
"""

# Valid rows with their shuffled position and split (seed 42, ratio 0.8).
SPLIT_ROWS_SQL = VALID_ROWS_SQL + """,
ranked AS (
  SELECT *, (row_number() OVER (PARTITION BY dataset
                ORDER BY md5('42:' || specimen_id::VARCHAR), specimen_id) - 1)::BIGINT AS pos,
         count(*) OVER (PARTITION BY dataset) AS n
  FROM valid),
splitted AS (
  SELECT *, CASE WHEN pos < floor(n * 0.8::DECIMAL(12,6)) THEN 'train' ELSE 'test' END AS split
  FROM ranked)
"""


def class_counts(inp: SpecimenInputs) -> dict[str, int]:
    """Class count C per dataset of the dictionary (a small, fixed-size table)."""
    return {r["dataset"]: int(r["n_classes"])
            for r in inp.datasets.select("dataset", "n_classes").collect()}


ROWS_PER_TASK = 500_000


def standardized_training_rows(rows: DataFrame, width: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """``rows`` (with ``split``) as :func:`training_rows`, to unpersist after use; these
    standardized as by :func:`standardize_by_train`; and the statistics.

    The statistics are read from the kept rows, so the split is computed once.
    """
    kept = training_rows(rows)
    return kept, *standardize_by_train(kept, width)


def training_rows(rows: DataFrame, id_col: str = "specimen_id") -> DataFrame:
    """Rows that an iterative fit scans many times.

    Hash-partitioned by row id over the cluster's cores, or more tasks where these
    would hold over ``ROWS_PER_TASK`` rows each, so a dataset holding most rows is
    still spread over every task, then checkpointed to the shared
    checkpoint folder and kept in memory.  The checkpoint cuts the lineage: each
    of the hundreds of short jobs of a fit plans against a plain scan, and a
    lost executor's partitions are read back from the checkpoint instead of
    being recomputed.
    """
    spark = rows.sparkSession
    ensure_checkpoint_dir(spark)
    parts = max(spark.sparkContext.defaultParallelism, -(-rows.count() // ROWS_PER_TASK), 1)
    saved = rows.repartition(parts, id_col).checkpoint(eager=True)
    return saved.persist(StorageLevel.MEMORY_AND_DISK)
