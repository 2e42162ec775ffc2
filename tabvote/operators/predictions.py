"""Member predictions as delivered: current rows, member weights and the vote.

Re-sent prediction rows are reduced with one ``max(struct(...))`` aggregate
per (run, specimen, member): a hash aggregate, not a window, so a large run
is spread over many tasks by its specimen ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabvote.functions import first_argmax

KEY = ["run_id", "specimen_id", "member"]


def current_predictions(preds: DataFrame, cluster_by_specimen: bool = False) -> DataFrame:
    """Latest arrived_at per (run_id, specimen_id, member), ties to larger pred_id.

    With ``cluster_by_specimen`` the rows are first hash-partitioned by
    (run_id, specimen_id), so a later per-specimen step (the vote) reuses
    the same partitioning without another shuffle.
    """
    src = preds.repartition("run_id", "specimen_id") if cluster_by_specimen else preds
    latest = F.max(F.struct("arrived_at", "pred_id", "split", "prediction", "label",
                            "predicted_at")).alias("_m")
    return (src.groupBy(*KEY).agg(latest)
            .select(*KEY, "_m.pred_id", "_m.split", "_m.prediction", "_m.label",
                    "_m.predicted_at", "_m.arrived_at"))


def with_class_count(rows: DataFrame, runs: DataFrame, datasets: DataFrame) -> DataFrame:
    """Attach the run's dataset and its class count C (runs without one drop out)."""
    run_c = (runs.select("run_id", "dataset")
             .join(datasets.select("dataset", "n_classes"), "dataset"))
    return rows.join(run_c, "run_id")


def in_range(pred_col: str = "prediction", c_col: str = "n_classes"):
    p = F.col(pred_col)
    return p.isNotNull() & (p >= 0) & (p < F.col(c_col))


def is_correct(pred_col: str = "prediction", label_col: str = "label"):
    return F.coalesce(F.col(pred_col) == F.col(label_col), F.lit(False))


def member_weights(current: DataFrame) -> DataFrame:
    """Per run and member: n_train, correct, accuracy, weight and an exact vote
    numerator.

    ``current`` holds current rows with n_classes.  weight = accuracy / sum of
    the run's accuracies, or 1/m when that sum is 0.  ``vote_num`` is an
    integer proportional to the weight (correct_m times the product of the
    other members' n_train), so votes can be compared exactly.
    """
    per = (current.filter(F.col("split") == "train")
           .groupBy("run_id", "member")
           .agg(F.count(F.lit(1)).alias("n_train"),
                F.count_if(is_correct() & in_range()).alias("correct")))
    per = per.withColumn("accuracy", F.col("correct") / F.col("n_train"))
    # Per run: m, sum of accuracies and the product of all n_train (as decimal).
    totals = per.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("m"),
        F.sum("accuracy").alias("acc_sum"),
        F.sum(F.when(F.col("correct") > 0, 1).otherwise(0)).alias("n_nonzero"),
        F.collect_list(F.struct("member", "n_train")).alias("_sizes"))
    out = per.join(totals, "run_id")
    others = F.aggregate(
        F.filter("_sizes", lambda s: s["member"] != F.col("member")),
        F.lit(1).cast("decimal(38,0)"),
        lambda acc, s: (acc * s["n_train"].cast("decimal(38,0)")).cast("decimal(38,0)"))
    all_zero = F.col("n_nonzero") == 0
    return out.select(
        "run_id", "member", F.col("n_train").cast("bigint").alias("n_train"), "correct",
        "accuracy",
        F.when(all_zero, F.lit(1.0) / F.col("m"))
        .otherwise(F.col("accuracy") / F.col("acc_sum")).alias("weight"),
        F.when(all_zero, F.lit(1).cast("decimal(38,0)"))
        .otherwise((F.col("correct").cast("decimal(38,0)") * others).cast("decimal(38,0)"))
        .alias("vote_num"))


def weighted_vote(test_rows: DataFrame, weights: DataFrame, max_classes: int,
                  group_cols=("run_id", "specimen_id")) -> DataFrame:
    """Hard vote per group: each member with a valid prediction adds its weight
    to that class; the highest score wins, lowest class on ties, class 0 if
    every member abstains.  A member without a weight (no training rows) adds 0,
    so every group gets a row.

    ``test_rows``: current test rows with member, prediction, label, n_classes.
    A group holds at most one row per member, so its vote list is bounded by
    the number of members.
    """
    votes = (test_rows.join(weights.select("run_id", "member", "vote_num"), ["run_id", "member"], "left")
             .withColumn("vote_num", F.coalesce("vote_num", F.lit(0).cast("decimal(38,0)")))
             .withColumn("_valid", in_range()))
    grouped = votes.groupBy(*group_cols).agg(
        F.max("label").alias("label"),
        F.collect_list(F.when(F.col("_valid"), F.struct(
            F.col("prediction").alias("p"), F.col("vote_num").alias("w")))).alias("_votes"))
    zero = F.lit(0).cast("decimal(38,0)")

    def score_of(c: int):
        # A one-argument lambda: PySpark reads a second parameter as the index.
        votes_for_c = F.filter("_votes", lambda v: v["p"] == F.lit(c))
        return F.aggregate(votes_for_c, zero, lambda acc, v: (acc + v["w"]).cast("decimal(38,0)"))

    scores = F.array(*[score_of(c) for c in range(max_classes)])
    return grouped.select(*group_cols, "label",
                          first_argmax(scores).alias("prediction"))
