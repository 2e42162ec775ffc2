"""Landmark (Nystrom) RBF SVM for groups too large for the exact kernel.

Per group, m landmark rows L give the feature map
``phi(x) = K(x, L) U S^(-1/2)`` from the eigendecomposition
``K(L, L) = U S U^T`` (eigenvalues below a relative floor are dropped), so
that ``phi(a) . phi(b)`` approximates ``K(a, b)`` (Williams and Seeger, 2001).
A linear one-vs-rest SVM without intercept is fitted on phi by the same
projected gradient rule as the exact mode, with ``K~ = Phi Phi^T``:

    s_i     = phi_i . w_c,            w_c = sum_j alpha_jc y_jc phi_j
    alpha_i = clip(alpha_i + eta * (1 - y_i s_i), 0, cost)

so the cost per round is linear in the row count.  The dual weights are row
state: each round's rows (with their new weights) are the next round's
input, persisted, with the lineage cut by a checkpoint every few rounds; the
per-group sums from which ``w_c`` follows come to the driver as small matrices.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabvote.operators import partials
from tabvote.operators.svm import KernelSums, kernel_block, signs
from tabvote.session import ship_package

EIGEN_FLOOR = 1e-10
CHECKPOINT_EVERY = 25
PART_ROWS = 512   # rows whose kernel values are held at a time


@dataclass
class LandmarkMap:
    landmarks: np.ndarray  # m x d
    projection: np.ndarray  # m x r
    gamma: float

    def kernel(self, X: np.ndarray) -> np.ndarray:
        return kernel_block(X, self.landmarks, self.gamma)

    def features(self, X: np.ndarray) -> np.ndarray:
        return self.kernel(X) @ self.projection


def landmark_map(L: np.ndarray, gamma: float) -> LandmarkMap:
    vals, vecs = np.linalg.eigh(kernel_block(L, L, gamma))
    keep = vals > EIGEN_FLOOR * max(vals.max(), 1e-300)
    return LandmarkMap(L, vecs[:, keep] / np.sqrt(vals[keep]), gamma)


@dataclass
class LinearModel:
    maps: dict[str, LandmarkMap]
    weights: dict[str, np.ndarray]  # r x C per group


_STATE = "grp string, n long, x binary, label binary, alpha binary, sums binary"


def fit(rows: DataFrame, maps: dict[str, LandmarkMap], classes_of: dict[str, int],
        cost: float | dict = 1.0, rounds: int = 100, group: str = "dataset",
        id_col: str = "specimen_id", label: str = "label") -> LinearModel:
    """Fit every group's linear one-vs-rest SVM on its landmark features.

    The projection is applied to the small sums, not to rows: ``phi . w = K(x, L) (P w)``
    and ``sum_j a_j phi_j = P^T sum_j a_j K(x_j, L)``.  So a round costs each row its kernel
    values once, in one pass that updates the weights and sums them.
    """
    spark = rows.sparkSession
    sc = spark.sparkContext
    ship_package(spark)
    costs = cost if isinstance(cost, dict) else {g: cost for g in maps}
    maps_b = sc.broadcast(maps)
    data = partials.packed(rows, group, (label,)).persist()

    # eta = 1 / max_i phi_i . sum_j phi_j, from two passes.
    def total_kernel(batch, acc):
        for g, X, _ in partials.block_parts(batch):
            if g in maps_b.value:
                partials.add(acc, (g, 0), maps_b.value[g].kernel(X).sum(axis=0))
    sums = partials.summed(data, total_kernel, max((len(m.landmarks) for m in maps.values()), default=1), len(maps))
    total = {g: maps[g].projection @ (maps[g].projection.T @ v) for (g, _), v in sums.items()}

    def max_row(batch, acc):
        for g, X, _ in partials.block_parts(batch):
            if g in total:
                v = float(np.max(maps_b.value[g].kernel(X) @ total[g]))
                acc[g, 0] = np.array([max(v, acc[g, 0][0]) if (g, 0) in acc else v])
    best = _max_per_group(data, max_row)
    eta = {g: 1.0 / best[g] for g in best if best[g] > 0}

    state = data.withColumn("alpha", F.lit(b""))
    held = data
    weights = {g: np.zeros((m.projection.shape[1], classes_of[g])) for g, m in maps.items()}
    for rnd in range(rounds):
        # One column of weights for each class, on the kernel values.
        w_b = sc.broadcast({g: maps[g].projection @ weights[g] for g in eta})

        def step(batches, w_b=w_b):
            for b in batches:
                for g, (X, labels, alpha) in partials.block_matrices(b):
                    if g not in w_b.value:
                        continue
                    new, sums = np.empty((len(X), classes_of[g])), np.zeros((len(maps_b.value[g].landmarks), classes_of[g]))
                    for i in range(0, len(X), PART_ROWS):
                        part = slice(i, i + PART_ROWS)
                        K, y = maps_b.value[g].kernel(X[part]), signs(labels[part, 0], classes_of[g])
                        old = alpha[part] if alpha.shape[1] else 0.0
                        new[part] = np.clip(old + eta[g] * (1.0 - y * (K @ w_b.value[g])), 0.0, costs[g])
                        sums += K.T @ (new[part] * y)
                    values = [g, len(X), X.tobytes(), labels.tobytes(), new.tobytes(), sums.tobytes()]
                    yield pa.RecordBatch.from_arrays([pa.array([v]) for v in values], names=["grp", "n", "x", "label", "alpha", "sums"])

        changed = state.mapInArrow(step, _STATE).persist()
        got: dict = {}
        table = changed.select("grp", "sums").toArrow()
        for g, v in zip(table.column("grp").to_pylist(), table.column("sums").to_pylist()):
            partials.add(got, g, np.frombuffer(v).reshape(-1, classes_of[g]))
        weights |= {g: maps[g].projection.T @ v for g, v in got.items()}
        held.unpersist()
        held, state = changed, changed.drop("sums")
        if (rnd + 1) % CHECKPOINT_EVERY == 0 and rnd + 1 < rounds:
            state = state.checkpoint(eager=True)
        w_b.unpersist()
    held.unpersist()
    return LinearModel(maps, weights)


def _max_per_group(rows: DataFrame, per_batch) -> dict[str, float]:
    def run(batches):
        acc: dict = {}
        for b in batches:
            per_batch(b, acc)
        if acc:
            yield pa.RecordBatch.from_arrays(
                [pa.array([k[0] for k in acc], pa.string()),
                 pa.array([float(v[0]) for v in acc.values()], pa.float64())], names=["grp", "m"])
    out = rows.mapInArrow(run, "grp string, m double").groupBy("grp").agg(F.max("m").alias("m"))
    return {r["grp"]: r["m"] for r in out.collect()}


def predictions(rows: DataFrame, model: LinearModel, group: str = "dataset",
                id_col: str = "specimen_id") -> DataFrame:
    """Per row: the class with the largest linear decision (lowest on ties)."""
    ship_package(rows.sparkSession)
    model_b = rows.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        m = model_b.value
        sums: dict[str, KernelSums] = {}
        for b in batches:
            ids, groups, preds = [], [], []
            for g, idx, X in partials.group_matrices(b, group):
                if g not in m.maps:
                    continue
                if g not in sums:
                    sums[g] = KernelSums(m.maps[g].landmarks, m.maps[g].gamma, m.maps[g].projection @ m.weights[g])
                dec = sums[g](X)
                ids.append(partials.column_numpy(b, id_col, idx))
                groups += [g] * len(idx)
                preds.append(np.argmax(dec, axis=1))
            if groups:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(ids), pa.int64()), pa.array(groups, pa.string()),
                     pa.array(np.concatenate(preds).astype(np.int32), pa.int32())],
                    names=[id_col, group, "prediction"])
    return rows.select(id_col, group, "features").mapInArrow(
        run, f"{id_col} bigint, {group} string, prediction int")
