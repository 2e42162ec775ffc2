"""The accuracy-weighted hard vote of the three members, for rows that carry
one prediction column per member.

weight_m = accuracy_m / sum of the members' accuracies on the training rows
(1/m each when all are 0).  Each member adds its weight to its predicted
class; the highest score wins, the lowest class on ties, class 0 when every
member abstains (a null or out-of-range prediction abstains).  Scores are
compared exactly: weight_m is proportional to the integer
``correct_m * prod(n_train of the other members)``, so the vote adds integers.

The weights form one small row per group, joined by broadcast; the vote is a
per-row expression, with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabvote.functions import first_argmax

MEMBERS = ("svm", "network", "kmeans")
DEC = "decimal(38,0)"


def _valid(col: str, classes: str = "n_classes") -> Column:
    p = F.col(col)
    return p.isNotNull() & (p >= 0) & (p < F.col(classes))


def member_weights(rows: DataFrame, group: str = "dataset", members=MEMBERS,
                   label: str = "label") -> DataFrame:
    """Per group: n_train, and per member its correct count, accuracy, weight
    and integer vote weight ``vote_<member>``.  ``rows`` are the training rows
    with member prediction columns and n_classes."""
    aggs = [F.count(F.lit(1)).alias("n_train")]
    aggs += [F.count_if(_valid(m) & (F.col(m) == F.col(label))).alias(f"correct_{m}")
             for m in members]
    per = rows.groupBy(group).agg(*aggs)
    acc = {m: F.col(f"correct_{m}") / F.col("n_train") for m in members}
    total = sum((acc[m] for m in members[1:]), acc[members[0]])
    none = sum((F.col(f"correct_{m}") for m in members[1:]), F.col(f"correct_{members[0]}")) == 0
    cols = [group, F.col("n_train").cast("bigint").alias("n_train")]
    for m in members:
        cols += [acc[m].alias(f"accuracy_{m}"),
                 F.when(none, F.lit(1.0 / len(members))).otherwise(acc[m] / total)
                 .alias(f"weight_{m}"),
                 # Every member here scored the same rows, so correct counts
                 # are proportional to the weights.
                 F.when(none, F.lit(1)).otherwise(F.col(f"correct_{m}")).cast(DEC)
                 .alias(f"vote_{m}")]
    return per.select(*cols)


def vote(rows: DataFrame, weights: DataFrame, max_classes: int, group: str = "dataset",
         members=MEMBERS, out_col: str = "ensemble") -> DataFrame:
    """Add the weighted vote as ``out_col`` (rows need n_classes)."""
    # A vote weight is at most a number of rows, so sums of them fit a bigint.
    w = weights.select(group, *[F.col(f"vote_{m}").cast("bigint").alias(f"vote_{m}") for m in members])
    joined = rows.join(F.broadcast(w), group)
    zero = F.lit(0).cast("bigint")
    scores = []
    for c in range(max_classes):
        s = zero
        for m in members:
            s = s + F.when(_valid(m) & (F.col(m) == c), F.col(f"vote_{m}")).otherwise(zero)
        scores.append(F.when(F.lit(c) < F.col("n_classes"), s))
    return (joined.withColumn(out_col, first_argmax(F.array(*scores)))
            .drop(*[f"vote_{m}" for m in members]))
