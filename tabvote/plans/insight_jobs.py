"""What an ensemble's accuracy depends on: its features and the number of training rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabvote.functions import decimal_floor
from tabvote.operators import ensemble
from tabvote.operators.ordering import shuffled_positions
from tabvote.operators.scaling import apply_standardizer, fit_standardizer
from tabvote.plans.common import placed_valid, specimen_inputs, split_valid, standardized_training_rows, training_rows
from tabvote.plans.ensemble_jobs import dims_of, evaluate, fit_members, member_predictions, set_weights

SHARES = (0.1, 0.3, 1.0)


def is_right() -> Column:
    """1.0 where the vote names the label, else 0.0."""
    return F.coalesce(F.col("ensemble") == F.col("label"), F.lit(False)).cast("double")


def exchanged_features(test: DataFrame, seed=7) -> DataFrame:
    """Each test row once as it is (feature_idx -1) and once per feature with that value
    taken from the next row of its dataset in a shuffled order, the last row's from the first.

    Neighbours meet by position in a join, so a large dataset is spread over all tasks.
    """
    placed = shuffled_positions(test.select("specimen_id", "dataset", "features", "label", "n_classes"), seed)
    given = placed.select("dataset", F.pmod(F.col("pos") - 1, F.col("n")).alias("pos"), F.col("features").alias("other"))
    copies = placed.join(given, ["dataset", "pos"]).withColumn(
        "feature_idx", F.explode(F.sequence(F.lit(-1), F.size("features") - 1)))
    swapped = F.transform("features", lambda x, j: F.when(j == F.col("feature_idx"), F.get("other", j)).otherwise(x))
    return copies.select("dataset", "feature_idx", swapped.alias("features"), "label", "n_classes")


def feature_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Per dataset and feature, the ensemble's test accuracy lost when the feature's values
    are exchanged between specimens.  The ensemble is fitted once."""
    inp = specimen_inputs(spark, folder)
    kept, rows, _ = standardized_training_rows(split_valid(inp), inp.width)
    fitted = fit_members(rows.filter("split = 'train'"), inp.width, dims_of(inp))
    evaluate(spark, rows, inp.width, inp.max_classes, fitted, None)   # sets the vote weights
    copies = exchanged_features(rows.filter("split = 'test'"))
    scored = ensemble.vote(member_predictions(copies, fitted, inp.width), fitted.weights, inp.max_classes)
    # One row per dataset and feature, kept as a checkpoint since it is read twice.
    accuracy = scored.groupBy("dataset", "feature_idx").agg(F.count(F.lit(1)).alias("n_test"), F.avg(is_right()).alias("accuracy")).checkpoint()
    kept.unpersist()
    names = inp.datasets.select("dataset", F.posexplode("feature_names").alias("feature_idx", "feature_name"))
    order = Window.partitionBy("dataset").orderBy(F.desc("importance"), "feature_idx")
    return (accuracy.filter("feature_idx < 0").drop("feature_idx")
            .join(accuracy.filter("feature_idx >= 0").select("dataset", "feature_idx", F.col("accuracy").alias("exchanged_accuracy")), "dataset")
            .join(names, ["dataset", "feature_idx"], "left")
            .withColumn("importance", F.col("accuracy") - F.col("exchanged_accuracy"))
            .select("dataset", "feature_idx", "feature_name", "n_test", "accuracy", "exchanged_accuracy", "importance",
                    F.row_number().over(order).alias("rank")))


def learning_curve(spark: SparkSession, folder: str, shares=SHARES) -> DataFrame:
    """Per dataset and share, the ensemble's accuracy when fitted on the first rows of the
    shuffled train rows only, on these rows and on all test rows.

    Every share of every dataset is a group of one fit.
    """
    inp = specimen_inputs(spark, folder)
    split = placed_valid(inp)
    n_train = decimal_floor(F.col("n"), 0.8)
    # The smallest whole number that is not below share * n_train.
    fits = F.array(*[F.struct(F.lit(float(s)).alias("share"), (-decimal_floor(-n_train, s)).alias("n_fit")) for s in shares])
    rows = (split.select("specimen_id", "dataset", "features", "label", "n_classes", "pos", "split", F.explode(fits).alias("f"))
            .filter((F.col("split") == "test") | (F.col("pos") < F.col("f.n_fit")))
            .withColumn("share", F.col("f.share")).withColumn("fit", F.concat_ws("|", "dataset", "share")).drop("f", "pos"))
    stats = fit_standardizer(rows.filter("split = 'train'"), ["fit"], inp.width)
    data = training_rows(apply_standardizer(rows, stats, ["fit"], inp.width))
    dims = {f"{dataset}|{float(share)}": size for dataset, size in dims_of(inp).items() for share in shares}
    fitted = fit_members(data.filter("split = 'train'"), inp.width, dims, group="fit")
    # Kept without the features, since the weights and the vote both read every row's predictions.
    members = member_predictions(data, fitted, inp.width, "fit").select(
        "fit", "dataset", "share", "split", "label", "n_classes", *ensemble.MEMBERS).persist()
    train = F.col("split") == "train"
    set_weights(fitted, members.filter(train), "fit")
    scored = ensemble.vote(members, fitted.weights, inp.max_classes, "fit")
    result = scored.groupBy("dataset", "share").agg(
        F.count_if(train).alias("n_fit"), F.count_if(~train).alias("n_test"),
        F.avg(F.when(train, is_right())).alias("fit_accuracy"), F.avg(F.when(~train, is_right())).alias("test_accuracy")).checkpoint()
    members.unpersist()
    data.unpersist()
    return result
