"""Feature scaling and noise augmentation.

Fitted statistics are a small table keyed by group (one row per dataset),
joined back to the rows by broadcast; its size is bounded by the dataset
dictionary, which is itself broadcast only after a size check.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabvote.functions import dense_array, elem, hashed_uniform
from tabvote.operators.stats import feature_stats


def fit_standardizer(df: DataFrame, group_cols: list[str], width: int) -> DataFrame:
    """Mean and population std per group and feature (arrays of ``width``)."""
    return feature_stats(df, group_cols, width, ("mean", "std")).drop("n")


def apply_standardizer(df: DataFrame, stats: DataFrame, group_cols: list[str], width: int,
                       features: str = "features") -> DataFrame:
    """(x - mean) / std per feature; 0.0 where std is 0."""
    joined = df.join(F.broadcast(stats.select(*group_cols, F.col("mean").alias("_mean"),
                                              F.col("std").alias("_std"))), group_cols)
    scaled = []
    for j in range(width):
        x, m, s = elem(features, j), elem("_mean", j), elem("_std", j)
        scaled.append(F.when(s > 0, (x - m) / s).otherwise(F.lit(0.0)))
    return (joined.withColumn(features, dense_array(scaled, F.size(features)))
            .drop("_mean", "_std"))


def fit_minmax(df: DataFrame, group_cols: list[str], width: int) -> DataFrame:
    return feature_stats(df, group_cols, width, ("min", "max")).drop("n")


def apply_minmax(df: DataFrame, stats: DataFrame, group_cols: list[str], width: int,
                 features: str = "features") -> DataFrame:
    """(x - min) / (max - min) per feature; a constant feature is left unchanged."""
    joined = df.join(F.broadcast(stats.select(*group_cols, F.col("min").alias("_min"),
                                              F.col("max").alias("_max"))), group_cols)
    scaled = []
    for j in range(width):
        x, lo, hi = elem(features, j), elem("_min", j), elem("_max", j)
        scaled.append(F.when(hi > lo, (x - lo) / (hi - lo)).otherwise(x))
    return (joined.withColumn(features, dense_array(scaled, F.size(features)))
            .drop("_min", "_max"))


def gaussian_augment(df: DataFrame, width: int, noise_std: float = 0.1, seed=42,
                     id_col: str = "specimen_id", features: str = "features") -> DataFrame:
    """x + noise_std * N(0,1) per value, Box-Muller on hashed uniforms.

    u1 = u(seed,'u1',id,j), u2 = u(seed,'u2',id,j); the noise depends only on
    the row id and feature index, never on partitioning.
    """
    ident = F.col(id_col)
    noisy = []
    for j in range(width):
        u1 = hashed_uniform(seed, "u1", ident, j)
        u2 = hashed_uniform(seed, "u2", ident, j)
        z = F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2.0 * math.pi) * u2)
        noisy.append(elem(features, j) + F.lit(float(noise_std)) * z)
    return df.withColumn(features, dense_array(noisy, F.size(features)))
