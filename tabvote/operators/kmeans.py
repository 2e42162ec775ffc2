"""k-means classification, fitted for every group (dataset) at once.

The rows stay on the executors.  A round is one pass over them: the centroids of
all groups, a few numbers per group, travel with the tasks, and each task returns
one row of sums per group.

Seeding is k-means++ (one uniform row, then rows drawn in proportion to the
squared distance from the nearest seed).  Drawing uses the smallest
``-ln(u)/d2`` per group, which samples in proportion to ``d2`` without a
cumulative sum, and ``u`` is a hash of the row id, so the draw does not depend
on partitioning.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabvote.functions import elem, first_argmin, sq_dists
from tabvote.functions.hashing import hashed_uniforms
from tabvote.operators import partials

CENTROIDS_SCHEMA = T.StructType([
    T.StructField("grp", T.StringType()),
    T.StructField("centroids", T.ArrayType(T.ArrayType(T.DoubleType()))),
])


@dataclass
class KMeansModel:
    """Centroids per group (k x d arrays), with the fitting record."""
    centroids: dict[str, np.ndarray]
    rounds: dict[str, int] = field(default_factory=dict)
    trace: list[tuple[str, int, float, float]] = field(default_factory=list)

    def table(self, spark: SparkSession, group: str = "dataset") -> DataFrame:
        """One row per group with its centroids, for a broadcast join."""
        return centroid_table(spark, self.centroids, group)


def centroid_table(spark: SparkSession, centroids: dict[str, np.ndarray],
                   group: str = "dataset") -> DataFrame:
    rows = [(g, [[float(v) for v in c] for c in np.asarray(cs)]) for g, cs in centroids.items()]
    return spark.createDataFrame(rows, CENTROIDS_SCHEMA).withColumnRenamed("grp", group)


def with_assignment(rows: DataFrame, centroids: DataFrame, k_max: int, width: int,
                    group: str = "dataset", features: str = "features") -> DataFrame:
    """Add ``cluster`` (nearest centroid, lowest index on ties) and ``dist2``.

    Rows of groups without centroids drop out (inner broadcast join; the
    centroid table has one row per group).
    """
    dists = sq_dists(features, "centroids", k_max, width)
    return (rows.join(F.broadcast(centroids), group)
            .withColumn("_d", dists)
            .withColumn("cluster", first_argmin("_d"))
            .withColumn("dist2", F.array_min("_d"))
            .drop("_d", "centroids"))


def _collect_by_group(df: DataFrame, group: str) -> dict:
    out: dict = {}
    for r in df.collect():
        out.setdefault(r[group], []).append(r)
    return out


def seed(rows: DataFrame, k_of: dict[str, int], width: int, seed_value=42,
         id_col: str = "specimen_id", group: str = "dataset",
         features: str = "features",
         allow_fewer: bool = False) -> dict[str, list[tuple[int, np.ndarray]]]:
    """k-means++ seeds per group: a list of (row id, centroid).

    Round 0 takes the row with the smallest u(seed,'seed',0,id); round r the
    row with the smallest -ln(u(seed,'seed',r,id))/d2 among rows with d2 > 0,
    ties to the smaller id.  A group with fewer than k distinct points is left
    out, or with ``allow_fewer`` gets one seed per distinct point.  Each round is one aggregate job over all groups.
    ``seed_value`` is one value for all groups or a dict by group.
    """
    chosen: dict[str, list[tuple[int, np.ndarray]]] = {}
    seeds = seed_value if isinstance(seed_value, dict) else dict.fromkeys(k_of, seed_value)
    # An id is kept as two doubles, since one cannot hold every bigint.
    ident = F.col(id_col).cast("bigint")
    packed = partials.packed(rows, group, (F.shiftright(ident, 32), ident.bitwiseAND(F.lit(0xFFFFFFFF))), features).persist()
    for rnd in range(max(k_of.values(), default=0)):
        active = {g: np.array([c for _, c in chosen.get(g, [])]) for g, k in k_of.items()
                  if k > rnd and len(chosen.get(g, [])) == rnd}
        if not active:
            break
        best = (packed.mapInArrow(_drawn(active, {g: f"{seeds[g]}:seed:{rnd}" for g in active}), "grp string, s double, id bigint, f array<double>")
                .groupBy("grp").agg(F.min(F.struct("s", "id", "f")).alias("_m")))
        found = {r["grp"]: r["_m"] for r in best.collect()}
        for g in active:
            if g in found:
                chosen.setdefault(g, []).append((int(found[g]["id"]), np.array(found[g]["f"], dtype=float)))
            elif not allow_fewer:
                chosen.pop(g, None)  # fewer than k distinct points
    packed.unpersist()
    return chosen


def _drawn(seeds: dict[str, np.ndarray], heads: dict[str, str]):
    """Pass over packed rows with both halves of their id, which yields each block's row with the
    smallest draw, divided by the squared distance from the nearest seed if there are seeds.
    A group's draws are hashes of its text in ``heads`` and the row ids."""
    def run(batches):
        for b in batches:
            for g, X, (high, low) in partials.block_parts(b):
                if g not in seeds:
                    continue
                ids = (high.astype(np.int64) << 32) + low.astype(np.int64)
                score = hashed_uniforms(ids, heads[g])
                at = np.arange(len(X))
                if len(seeds[g]):
                    dist = sq_distances(X, seeds[g]).min(axis=1)
                    at = np.flatnonzero(dist > 0)
                    score = -np.log(score[at]) / dist[at]
                if len(at):
                    ties = at[score == score.min()]
                    ident, x = min((int(ids[i]), X[i].tolist()) for i in ties)
                    yield pa.RecordBatch.from_arrays([pa.array([g]), pa.array([float(score.min())]), pa.array([ident], pa.int64()),
                                                      pa.array([x], pa.list_(pa.float64()))], names=["grp", "s", "id", "f"])
    return run


def lloyd_sums(rows: DataFrame, centroids: DataFrame, k_max: int, width: int,
               group: str = "dataset", features: str = "features") -> DataFrame:
    """Per group and cluster: size, sum of dist2 and the mean of each coordinate.

    One hash aggregate with map-side partial aggregation; a hot group is
    combined on each executor before the shuffle.
    """
    assigned = with_assignment(rows, centroids, k_max, width, group, features)
    aggs = [F.count(F.lit(1)).alias("size"), F.sum("dist2").alias("cost")]
    aggs += [F.avg(elem(features, j)).alias(f"m{j}") for j in range(width)]
    return assigned.groupBy(group, "cluster").agg(*aggs)


def sq_distances(X: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """n x k squared distances, summed in the order of the column expression, so that ties fall alike."""
    dist = np.zeros((len(X), len(centroids)))
    for j in range(X.shape[1]):
        dist += (X[:, j:j + 1] - centroids[:, j]) ** 2
    return dist


def _cluster_sums(X: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """k x (d + 2): per cluster the rows' coordinate sums, number and total squared distance."""
    dist = sq_distances(X, centroids)
    cluster = np.argmin(dist, axis=1)
    values = np.column_stack([X, np.ones(len(X)), dist[np.arange(len(X)), cluster]])
    return np.column_stack([np.bincount(cluster, v, len(centroids)) for v in values.T])


def lloyd_step(rows: DataFrame, centroids: dict[str, np.ndarray], width: int, group: str = "dataset",
               features: str = "features", partitions: int | None = None):
    """One update for every group in ``centroids``, in one pass over the rows.

    Returns {group: (new centroids, move, cost)} where move is the largest
    change of any single coordinate and cost the total squared distance under
    the assignment to the old centroids.  An empty cluster keeps its centroid.
    """
    return _step(partials.packed(rows, group, features=features), centroids, width, partitions)


def _step(blocks: DataFrame, centroids: dict[str, np.ndarray], width: int, partitions: int | None = None):
    """:func:`lloyd_step` on packed rows."""
    def add_batch(batch, sums) -> None:
        for g, X, _ in partials.block_parts(batch):
            if g in centroids:
                partials.add(sums, (g, 0), _cluster_sums(X, centroids[g]).ravel())

    k_max = max(len(c) for c in centroids.values())
    totals = partials.summed(blocks, add_batch, k_max * (width + 2), len(centroids), partitions)
    out = {}
    for g, old in centroids.items():
        if (g, 0) not in totals:
            out[g] = np.array(old, dtype=float), 0.0, 0.0
            continue
        sums = totals[g, 0].reshape(len(old), -1)
        size = sums[:, -2:-1]
        new = np.where(size > 0, sums[:, :-2] / np.maximum(size, 1), old)
        out[g] = new, float(np.max(np.abs(new - old), initial=0.0)), float(sums[:, -1].sum())
    return out


def fit(rows: DataFrame, k_of: dict[str, int], width: int, max_iter: int | dict = 100,
        tol: float | dict = 1e-4, seed_value=42, id_col: str = "specimen_id",
        group: str = "dataset", features: str = "features",
        allow_fewer: bool = False) -> KMeansModel:
    """Seed, then alternate assign and update until a group's move is below
    ``tol`` (that round still counts) or ``max_iter`` rounds have run.

    ``max_iter`` and ``tol`` may be per-group dicts.  Groups that have
    converged leave the loop, so later rounds scan only the others.
    """
    seeds = seed(rows, k_of, width, seed_value, id_col, group, features, allow_fewer)
    cent = {g: np.array([c for _, c in s]) for g, s in seeds.items()}
    cap = max_iter if isinstance(max_iter, dict) else {g: max_iter for g in cent}
    tols = tol if isinstance(tol, dict) else {g: tol for g in cent}
    model = KMeansModel(cent)
    active = {g for g in cent if cap.get(g, 0) > 0}
    for g in cent:
        model.rounds[g] = 0
    blocks = partials.packed(rows, group, features=features).persist()
    rnd, partitions = 0, blocks.rdd.getNumPartitions() if active else None
    while active:
        rnd += 1
        step = _step(blocks, {g: model.centroids[g] for g in active}, width, partitions)
        for g, (new, move, cost) in step.items():
            model.centroids[g] = new
            model.rounds[g] = rnd
            model.trace.append((g, rnd, move, cost))
            if move < tols[g] or rnd >= cap[g]:
                active.discard(g)
    blocks.unpersist()
    return model


def class_map(assigned: DataFrame, k_of: dict[str, int], group: str = "dataset",
              label: str = "label") -> DataFrame:
    """Majority label per cluster (lowest label on ties; 0 for an empty
    cluster) and member count, for every cluster 0..k-1 of every group."""
    return _majority(assigned.groupBy(group, "cluster", label).agg(F.count(F.lit(1)).alias("c")), k_of, group, label)


def fitted_class_map(rows: DataFrame, centroids: dict[str, np.ndarray], group: str = "dataset",
                     label: str = "label", features: str = "features") -> DataFrame:
    """:func:`class_map` of the rows' nearest centroids.  Tasks count labels on packed rows."""
    def count(batches):
        for b in batches:
            for g, X, (labels,) in partials.block_parts(b):
                if g in centroids:
                    pairs = np.column_stack([np.argmin(sq_distances(X, centroids[g]), axis=1), labels])
                    found, n = np.unique(pairs, axis=0, return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([g] * len(n)), pa.array(found[:, 0].astype(np.int32)), pa.array(found[:, 1], from_pandas=True).cast(pa.int32()), pa.array(n)],
                        names=[group, "cluster", label, "c"])

    counts = (partials.packed(rows, group, (label,), features)
              .mapInArrow(count, f"{group} string, cluster int, {label} int, c long")
              .groupBy(group, "cluster", label).agg(F.sum("c").alias("c")))
    return _majority(counts, {g: len(c) for g, c in centroids.items()}, group, label)


def _majority(counts: DataFrame, k_of: dict[str, int], group: str, label: str) -> DataFrame:
    """:func:`class_map` of the number ``c`` of rows by group, cluster and label."""
    spark = counts.sparkSession
    best = counts.groupBy(group, "cluster").agg(
        F.max(F.struct(F.col("c"), (-F.col(label)).alias("neg"))).alias("_m"),
        F.sum("c").alias("n"))
    grid = spark.createDataFrame([(g, c) for g, k in k_of.items() for c in range(k)],
                                 f"{group} string, cluster int")
    return (grid.join(best, [group, "cluster"], "left")
            .select(group, F.col("cluster").cast("int").alias("cluster"),
                    F.coalesce(-F.col("_m.neg"), F.lit(0)).cast("int").alias("class"),
                    F.coalesce("n", F.lit(0)).cast("bigint").alias("n")))


def class_lookup(mapping: DataFrame, group: str = "dataset") -> DataFrame:
    """Cluster-to-class map as one array per group (index = cluster)."""
    return (mapping.groupBy(group)
            .agg(F.sort_array(F.collect_list(F.struct("cluster", "class"))).alias("_m"))
            .select(group, F.transform("_m", lambda s: s["class"]).alias("class_of")))


def predict(rows: DataFrame, centroids: DataFrame, lookup: DataFrame, k_max: int, width: int,
            group: str = "dataset", features: str = "features",
            out_col: str = "prediction") -> DataFrame:
    """Class of the nearest centroid (both small tables broadcast)."""
    assigned = with_assignment(rows, centroids, k_max, width, group, features)
    return (assigned.join(F.broadcast(lookup), group)
            .withColumn(out_col, F.get("class_of", F.col("cluster")).cast("int"))
            .drop("class_of"))

