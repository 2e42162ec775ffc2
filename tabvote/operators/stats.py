"""Per-group feature statistics: count, mean, population std, min, max.

One hash aggregate with map-side partial aggregation: element j of every
feature array is aggregated as its own column, so a hot group is combined on
each executor before the shuffle and no row is exploded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabvote.functions import elem

STAT_FUNCS = {
    "mean": F.avg,
    "std": F.stddev_pop,
    "min": F.min,
    "max": F.max,
    "sum": F.sum,
}


def feature_stats(df: DataFrame, group_cols: list[str], width: int,
                  stats=("mean", "std"), features: str = "features") -> DataFrame:
    """Per group: n and one array per statistic, of ``width`` entries.

    Entries past a group's feature count are null; callers cut them with
    ``slice(arr, 1, n_features)``.
    """
    aggs = [F.count(F.lit(1)).alias("n")]
    for name in stats:
        fn = STAT_FUNCS[name]
        aggs.append(F.array(*[fn(elem(features, j)) for j in range(width)]).alias(name))
    return df.groupBy(*group_cols).agg(*aggs)


def stats_long(stats_df: DataFrame, group_cols: list[str], stats=("mean", "std"),
               length_col: str = "n_features") -> DataFrame:
    """One row per group and feature_idx, cut to the group's feature count."""
    zipped = F.arrays_zip(*[F.col(s).alias(s) for s in stats])
    exploded = stats_df.select(*group_cols, "n", length_col,
                               F.posexplode(zipped).alias("feature_idx", "z"))
    return (exploded.filter(F.col("feature_idx") < F.col(length_col))
            .select(*group_cols, F.col("feature_idx").cast("int").alias("feature_idx"),
                    F.col("n").cast("bigint").alias("n"),
                    *[F.col("z")[s].alias(s) for s in stats]))
