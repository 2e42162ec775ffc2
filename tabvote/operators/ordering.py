"""Repeatable shuffles and exact-size positional splits.

Rows of a group are ordered by a hex hash key, then an id.  A global
``row_number`` over a group would put the whole group in one task, and one
dataset can hold a large share of all rows.  Instead the key's leading hex
digits (an order-preserving prefix) cut each group into up to 16**digits
buckets: rows are ranked inside their bucket, bucket sizes are counted, and
running bucket offsets are added.  The result is the exact global rank with
work spread over (group, bucket) tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabvote.functions import decimal_floor, order_key

PREFIX_DIGITS = 4
CUT_DIGITS = 3    # leading hex digits by which shuffle keys are counted to find a cut
ID_RANGES = 128   # id ranges that an ordering by id ranks apart


def positions(df: DataFrame, group_cols: list[str], key_col: str, tie_col: str,
              bucket: Column | None = None) -> DataFrame:
    """Add ``pos`` (0-based rank in (key, tie) order within the group) and
    ``n`` (group size).  ``bucket`` must not fall as the key rises; without it, the
    key's leading digits are used."""
    bucketed = df.withColumn("_bucket", F.substring(F.col(key_col), 1, PREFIX_DIGITS) if bucket is None else bucket)
    in_bucket = Window.partitionBy(*group_cols, "_bucket").orderBy(key_col, tie_col)
    ranked = bucketed.withColumn("_rn", F.row_number().over(in_bucket))
    counts = bucketed.groupBy(*group_cols, "_bucket").agg(F.count(F.lit(1)).alias("_cnt"))
    # The offset table has at most (groups x 16**digits) rows, far fewer than
    # the data; its window runs per group over bucket counts only.
    before = (Window.partitionBy(*group_cols).orderBy("_bucket")
              .rowsBetween(Window.unboundedPreceding, -1))
    whole = Window.partitionBy(*group_cols)
    offsets = counts.select(
        *group_cols, "_bucket",
        F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_offset"),
        F.sum("_cnt").over(whole).alias("n"))
    return (ranked.join(offsets, [*group_cols, "_bucket"])
            .withColumn("pos", (F.col("_offset") + F.col("_rn") - 1).cast("bigint"))
            .withColumn("n", F.col("n").cast("bigint"))
            .drop("_bucket", "_rn", "_offset"))


def shuffled_positions(df: DataFrame, seed=42, group_cols=("dataset",),
                       id_col: str = "specimen_id") -> DataFrame:
    """Rank rows per group by (md5 of '<seed>:<id>', id)."""
    keyed = df.withColumn("_okey", order_key(seed if not isinstance(seed, str) else F.col(seed), id_col))
    return positions(keyed, list(group_cols), "_okey", id_col).drop("_okey")


def split_by_position(df: DataFrame, train_ratio=0.8) -> DataFrame:
    """Add ``split``: 'train' for pos < floor(n * ratio) (exact decimal), else 'test'."""
    n_train = decimal_floor(F.col("n"), train_ratio if not isinstance(train_ratio, str)
                            else F.col(train_ratio))
    return df.withColumn("split", F.when(F.col("pos") < n_train, F.lit("train"))
                         .otherwise(F.lit("test")))


def shuffle_split(df: DataFrame, seed=42, train_ratio=0.8, group_cols=("dataset",),
                  id_col: str = "specimen_id") -> DataFrame:
    """Shuffle per group and split positionally (pos, n and split added)."""
    return split_by_position(shuffled_positions(df, seed, group_cols, id_col), train_ratio)


def shuffled_split(df: DataFrame, seed=42, train_ratio=0.8, group_cols=("dataset",),
                   id_col: str = "specimen_id") -> DataFrame:
    """The ``split`` of :func:`shuffle_split`, without the positions.

    No rows are sorted or shuffled: keys are counted by their leading digits, which tells
    where each group's first test row lies, and only the few rows there are ranked.
    """
    groups, ratio = list(group_cols), F.col(train_ratio) if isinstance(train_ratio, str) else F.lit(float(train_ratio))
    placed = df.withColumn("_okey", order_key(seed if not isinstance(seed, str) else F.col(seed), id_col))
    cell = F.substring("_okey", 1, CUT_DIGITS)
    upto = Window.partitionBy(*groups).orderBy("_cell")
    holding = (placed.groupBy(*groups, cell.alias("_cell")).agg(F.count(F.lit(1)).alias("_here"), F.first(ratio).alias("_ratio"))
               .withColumn("_before", F.sum("_here").over(upto) - F.col("_here"))
               .withColumn("_n_train", decimal_floor(F.sum("_here").over(Window.partitionBy(*groups)), F.col("_ratio")))
               .filter((F.col("_before") <= F.col("_n_train")) & (F.col("_n_train") < F.col("_before") + F.col("_here"))))
    near = placed.withColumn("_cell", cell).join(F.broadcast(holding), [*groups, "_cell"])
    return _split_at(placed, groups, ["_okey", id_col], near).drop("_okey")


def id_split(df: DataFrame, train_ratio=0.8, group_cols=("dataset",), id_col: str = "specimen_id") -> DataFrame:
    """The ``split`` of :func:`positional_split`, without the positions.

    No rows are sorted or shuffled: each group's first test row is looked for between two
    approximate quantiles of its ids.
    """
    groups, reach = list(group_cols), 0.002
    sides = [min(max(train_ratio + d, 0.0), 1.0) for d in (-reach, reach)]
    ends = df.groupBy(*groups).agg(F.percentile_approx(id_col, sides, 10_000).alias("_ends")).select(
        *groups, F.col("_ends")[0].alias("_low"), F.col("_ends")[1].alias("_high")).checkpoint()
    bounded = df.select(*groups, id_col).join(F.broadcast(ends), groups)
    sizes = (bounded.groupBy(*groups).agg(F.count(F.lit(1)).alias("_n"), F.count_if(F.col(id_col) < F.col("_low")).alias("_before"),
                                          F.count_if(F.col(id_col) <= F.col("_high")).alias("_upto"))
             .withColumn("_n_train", decimal_floor(F.col("_n"), train_ratio)))
    # A group whose quantiles are too far off is ranked whole.
    found = (F.col("_before") <= F.col("_n_train")) & (F.col("_n_train") < F.col("_upto"))
    sizes = sizes.select(*groups, "_n_train", found.alias("_found"), F.when(found, F.col("_before")).otherwise(0).alias("_before"))
    near = bounded.join(F.broadcast(sizes), groups).filter(~F.col("_found") | F.col(id_col).between(F.col("_low"), F.col("_high")))
    return _split_at(df, groups, [id_col], near)


def _split_at(df: DataFrame, groups: list[str], order: list[str], near: DataFrame) -> DataFrame:
    """``df`` with ``split``: the first ``_n_train`` rows of each group in ``order`` train.

    ``near`` has the rows among which each group's first test row is, with ``_n_train`` and
    the number ``_before`` of the group's rows that come before them all.
    """
    upto = Window.partitionBy(*groups).orderBy(*order)
    end = F.col("_before") + F.sum("_copies").over(upto)
    # _keep: rows with the key and id of the first test row that still train, as ids may repeat.
    cuts = (near.groupBy(*groups, *order, "_before", "_n_train").agg(F.count(F.lit(1)).alias("_copies"))
            .withColumn("_keep", F.col("_n_train") - (end - F.col("_copies")))
            .filter((F.col("_keep") >= 0) & (F.col("_keep") < F.col("_copies")))
            .select(*groups, F.struct(*order).alias("_cut"), "_keep").checkpoint())
    placed, place = df.join(F.broadcast(cuts), groups, "left"), F.struct(*order)
    # Without a first test row, all of the group's rows train.
    in_test = F.coalesce(place >= F.col("_cut"), F.lit(False))
    split = placed.withColumn("split", F.when(in_test, F.lit("test")).otherwise(F.lit("train")))
    if not cuts.filter(F.col("_keep") > 0).isEmpty():
        shared = F.coalesce((place == F.col("_cut")) & (F.col("_keep") > 0), F.lit(False))
        copy = F.row_number().over(Window.partitionBy(*groups).orderBy(*order))
        cut_open = placed.filter(shared).withColumn("split", F.when(copy <= F.col("_keep"), F.lit("train")).otherwise(F.lit("test")))
        split = split.filter(~shared).unionByName(cut_open)
    return split.drop("_cut", "_keep")


def smallest_per_group(df: DataFrame, group_cols: list[str], order_cols: list[str], k,
                       buckets: int = 64, most: int | None = None) -> DataFrame:
    """The ``k`` first rows of each group in ``order_cols`` order, with ``rank``
    (0-based).

    ``k`` is an int or a column (per-group count).  Two stages: the first k
    rows inside each (group, hash bucket), then the first k of that union,
    which holds at most buckets x k rows per group.  A hot group is spread
    over its buckets instead of landing in one task.  ``most`` is a literal bound
    on a per-group ``k``, with which Spark limits the rows before it shuffles them.
    """
    kc = F.lit(k) if isinstance(k, int) else (F.col(k) if isinstance(k, str) else k)
    bucket = F.pmod(F.xxhash64(*[F.col(c) for c in order_cols]), F.lit(buckets))
    inner = Window.partitionBy(*group_cols, "_b").orderBy(*order_cols)
    local = (df.withColumn("_b", bucket)
             .withColumn("_r", F.row_number().over(inner))
             .filter(F.col("_r") <= (F.lit(most) if most is not None else kc)))
    outer = Window.partitionBy(*group_cols).orderBy(*order_cols)
    return (local.withColumn("rank", (F.row_number().over(outer) - 1).cast("int"))
            .filter(F.col("rank") < kc)
            .drop("_b", "_r"))


def first_draws(df: DataFrame, group: str, key: str, id_col: str, k: int) -> DataFrame:
    """The ``k`` first rows of each group by (``key``, id), where ``key`` is a hash of the
    id: hex digits or a number in (0, 1).

    A hash spreads evenly, so the first rows lie below a bound that follows from the
    group's size, and only rows below it are ranked.  A group that has too few rows there,
    such as one with few different ids, is ranked whole.
    """
    sizes = df.groupBy(group).agg(F.count(F.lit(1)).alias("_n")).checkpoint()
    share = 1.2 * k / F.col("_n") + 100 / F.col("_n")
    if dict(df.dtypes)[key] == "string":
        bound = F.when(share < 1, F.lpad(F.lower(F.hex((share * 2 ** 32).cast("bigint"))), 8, "0")).otherwise("g")
    else:
        bound = F.when(share < 1, share).otherwise(2.0)
    below = df.join(F.broadcast(sizes.select(group, bound.alias("_bound"))), group).filter(F.col(key) < F.col("_bound")).drop("_bound")
    firsts = smallest_per_group(below, [group], [key, id_col], k).drop("rank").checkpoint()
    found = firsts.groupBy(group).agg(F.count(F.lit(1)).alias("_found"))
    short = [r[group] for r in sizes.join(found, group, "left").filter(F.coalesce("_found", F.lit(0)) < F.least("_n", F.lit(k))).collect()]
    if not short:
        return firsts
    whole = smallest_per_group(df.filter(F.col(group).isin(short)), [group], [key, id_col], k).drop("rank")
    return firsts.filter(~F.col(group).isin(short)).unionByName(whole)


def positional_split(df: DataFrame, train_ratio=0.8, group_cols=("dataset",),
                     id_col: str = "specimen_id") -> DataFrame:
    """Split each group in id order: the first floor(n * ratio) rows train.

    Buckets are ranges between sampled ids, so they hold about as many rows each
    however the ids lie.
    """
    edges = sorted(set(df.approxQuantile(id_col, [k / ID_RANGES for k in range(1, ID_RANGES)], 0.2 / ID_RANGES)))
    bucket = F.size(F.filter(F.array(*map(F.lit, edges)).cast("array<double>"), lambda e: e <= F.col(id_col).cast("double")))
    return split_by_position(positions(df, list(group_cols), id_col, id_col, bucket), train_ratio)
