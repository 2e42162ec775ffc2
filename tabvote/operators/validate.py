"""Specimen validation: which labelled rows can be used for training.

A row is valid when its features are present, hold no null or NaN element,
have the dataset's feature count, and its label lies in 0..C-1.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REASONS = ("null_features", "null_element", "wrong_length", "bad_label")


def with_dictionary(specimens: DataFrame, datasets: DataFrame) -> DataFrame:
    """Attach n_features, n_classes and class_names (inner join on dataset)."""
    return specimens.join(
        datasets.select("dataset", "n_features", "n_classes", "class_names"), "dataset")


def features_reason() -> Column:
    """The first failed check of the features alone, or null when they can be scored."""
    feats = F.col("features")
    return (
        F.when(feats.isNull(), F.lit("null_features"))
        .when(F.exists(feats, lambda x: x.isNull() | F.isnan(x)), F.lit("null_element"))
        .when(F.size(feats) != F.col("n_features"), F.lit("wrong_length"))
    )


def invalid_reason() -> Column:
    """The first failed check, or null for a valid row."""
    return F.coalesce(
        features_reason(),
        F.when(F.col("label").isNull() | (F.col("label") < 0)
              | (F.col("label") >= F.col("n_classes")), F.lit("bad_label")))


def valid_specimens(specimens: DataFrame, datasets: DataFrame) -> DataFrame:
    """Valid rows only: specimen_id, dataset, features, label, n_features, n_classes
    and any other specimen columns."""
    return (with_dictionary(specimens, datasets)
            .withColumn("_reason", invalid_reason())
            .filter(F.col("_reason").isNull())
            .drop("_reason"))


def validation_counts(specimens: DataFrame, datasets: DataFrame) -> DataFrame:
    """Per dataset: n_rows, n_valid and a count per failure reason."""
    rows = with_dictionary(specimens, datasets).withColumn("reason", invalid_reason())
    aggs = [F.count(F.lit(1)).alias("n_rows"),
            F.count_if(F.col("reason").isNull()).alias("n_valid")]
    aggs += [F.count_if(F.col("reason") == r).alias(r) for r in REASONS]
    return rows.groupBy("dataset").agg(*aggs)


def quarantine_rows(specimens: DataFrame, datasets: DataFrame) -> DataFrame:
    """Invalid rows with their reason, for a quarantine table.

    Rows whose dataset is not in the dictionary are kept with reason
    'unknown_dataset'.
    """
    joined = specimens.join(
        datasets.select("dataset", "n_features", "n_classes"), "dataset", "left")
    reason = F.when(F.col("n_features").isNull(), F.lit("unknown_dataset")).otherwise(invalid_reason())
    return (joined.withColumn("reason", reason)
            .filter(F.col("reason").isNotNull())
            .drop("n_features", "n_classes"))
