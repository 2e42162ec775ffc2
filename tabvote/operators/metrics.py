"""Classification metrics as DataFrames: accuracy, dense confusion matrices,
per-class precision, recall and F1, and macro-averaged scorecards.

Input rows carry grouping columns (for example run_id and model), label,
prediction and n_classes.  Counting is one partial-aggregated groupBy; the
dense C x C grid is generated from the (small) table of groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabvote.operators.predictions import in_range, is_correct


def accuracy(rows: DataFrame, group_cols: list[str]) -> DataFrame:
    """n, n_correct (null prediction is wrong) and accuracy per group."""
    return (rows.groupBy(*group_cols)
            .agg(F.count(F.lit(1)).alias("n"), F.count_if(is_correct()).alias("n_correct"))
            .withColumn("accuracy", F.col("n_correct") / F.col("n")))


def confusion_matrix(rows: DataFrame, group_cols: list[str]) -> DataFrame:
    """All C x C cells per group with counts, zeros included.

    Rows whose prediction is null or outside 0..C-1 fall in no cell.
    """
    counts = (rows.filter(in_range() & in_range("label"))
              .groupBy(*group_cols, "label", "prediction")
              .agg(F.count(F.lit(1)).alias("n")))
    groups = rows.groupBy(*group_cols).agg(F.max("n_classes").alias("n_classes"))
    classes = F.sequence(F.lit(0), F.col("n_classes") - 1)
    grid = (groups.select(*group_cols, F.explode(classes).alias("label"), "n_classes")
            .select(*group_cols, "label", F.explode(classes).alias("prediction")))
    return (grid.join(counts, [*group_cols, "label", "prediction"], "left")
            .select(*group_cols, F.col("label").cast("int").alias("label"),
                    F.col("prediction").cast("int").alias("prediction"),
                    F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n")))


def class_metrics(cm: DataFrame, group_cols: list[str]) -> DataFrame:
    """Per group and class: precision, recall and F1 from a dense matrix.

    precision = diagonal / column sum, recall = diagonal / row sum, each 0
    when its denominator is 0; f1 = 2PR/(P+R), 0 when P+R is 0.
    """
    diag = (cm.filter(F.col("label") == F.col("prediction"))
            .select(*group_cols, F.col("label").alias("class"), F.col("n").alias("tp")))
    col_sum = cm.groupBy(*group_cols, F.col("prediction").alias("class")).agg(
        F.sum("n").alias("pred_total"))
    row_sum = cm.groupBy(*group_cols, F.col("label").alias("class")).agg(
        F.sum("n").alias("true_total"))
    out = diag.join(col_sum, [*group_cols, "class"]).join(row_sum, [*group_cols, "class"])
    p = F.when(F.col("pred_total") > 0, F.col("tp") / F.col("pred_total")).otherwise(F.lit(0.0))
    r = F.when(F.col("true_total") > 0, F.col("tp") / F.col("true_total")).otherwise(F.lit(0.0))
    out = out.select(*group_cols, F.col("class").cast("int").alias("class"),
                     p.alias("precision"), r.alias("recall"))
    f1 = F.when(F.col("precision") + F.col("recall") > 0,
                2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall"))
                ).otherwise(F.lit(0.0))
    return out.withColumn("f1", f1)


def scorecard(rows: DataFrame, group_cols: list[str]) -> DataFrame:
    """Per group: n_test, accuracy (null or out-of-range is wrong) and the macro
    mean over all C classes of precision, recall and F1."""
    acc = (rows.groupBy(*group_cols)
           .agg(F.count(F.lit(1)).alias("n_test"),
                F.count_if(is_correct() & in_range()).alias("_correct"))
           .withColumn("accuracy", F.col("_correct") / F.col("n_test")).drop("_correct"))
    per_class = class_metrics(confusion_matrix(rows, group_cols), group_cols)
    macro = per_class.groupBy(*group_cols).agg(
        F.avg("precision").alias("macro_precision"), F.avg("recall").alias("macro_recall"),
        F.avg("f1").alias("macro_f1"))
    return acc.join(macro, group_cols, "left")
