"""One-vs-rest RBF support vector machine without intercept.

``K(a, b) = exp(-gamma * ||a - b||^2)``.  For class c, ``y_i = +1`` if the
row's label is c, else -1.  Without an intercept the dual has only box
constraints, so every weight is updated at once by projected gradient ascent:

    eta     = 1 / max_i sum_j K_ij
    alpha_i = clip(alpha_i + eta * (1 - y_i * sum_j alpha_j y_j K_ij), 0, cost)

The rule is quadratic in a group's training rows, so a group is fitted on at most
``max_fit_rows`` of them, the first in shuffle order.  That bound lets one task fit
one group: it computes the kernel once and then does all rounds, while Spark runs
the groups side by side in one job.  Groups are fitted in waves whose results stay
small enough for the driver; a group's model is the same whichever others are fitted
with it.  The landmark (Nystrom) method of ``tabvote.operators.landmarks`` uses all rows.

Prediction: decision_c(x) = sum over support rows of alpha_c y_c K(x, s);
the class with the largest decision wins, the lowest class on ties.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabvote.functions.hashing import order_key
from tabvote.operators import partials
from tabvote.operators.ordering import first_draws
from tabvote.session import ship_package

MAX_FIT_ROWS = 10_000   # training rows per group, the first in shuffle order
WAVE_ROWS = 200_000     # training rows of the groups fitted side by side
KERNEL_BYTES = 400 << 20   # of a kernel that a task keeps; tiles beyond it are computed in each round
TILE = 256   # rows and columns of a kernel tile, which stays in the processor's cache


def _left(A: np.ndarray, gamma: float) -> np.ndarray:
    return np.column_stack([2.0 * gamma * A, -gamma * np.einsum("ij,ij->i", A, A), np.ones(len(A))])


def _right(B: np.ndarray, gamma: float) -> np.ndarray:
    return np.column_stack([B, np.ones(len(B)), -gamma * np.einsum("ij,ij->i", B, B)]).T


def _kernel(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """K of prepared rows, whose product is -gamma times the squared distance."""
    k = left @ right
    np.minimum(k, 0.0, out=k)
    return np.exp(k, out=k)


def kernel_block(A: np.ndarray, B: np.ndarray, gamma: float) -> np.ndarray:
    """K between the rows of A and the rows of B."""
    return _kernel(_left(A, gamma), _right(B, gamma))


class KernelSums:
    """``K(X, B) @ V`` for any X, a tile at a time, so no large kernel block is held in memory."""

    def __init__(self, B: np.ndarray, gamma: float, V: np.ndarray, kind=np.float64):
        self.gamma, self.kind, self.width = gamma, kind, V.shape[1]
        right, V = _right(B, gamma).astype(kind), V.astype(kind)
        self.tiles = [(np.ascontiguousarray(right[:, j:j + TILE]), V[j:j + TILE]) for j in range(0, len(B), TILE)]

    def __call__(self, X: np.ndarray) -> np.ndarray:
        left, out = _left(X, self.gamma).astype(self.kind), np.zeros((len(X), self.width))
        for i in range(0, len(X), TILE):
            rows = left[i:i + TILE]
            for right, v in self.tiles:
                out[i:i + TILE] += _kernel(rows, right) @ v
        return out


def kernel_times(A: np.ndarray, B: np.ndarray, gamma: float, V: np.ndarray) -> np.ndarray:
    """K(A, B) @ V."""
    return KernelSums(B, gamma, V)(A)


class Decider:
    """The class with the largest decision for rows of one group, the lowest on ties.

    Decisions are first summed in single precision.  Where the two largest are closer than
    its rounding errors can reach, the row's decisions are summed again in double precision.
    """

    def __init__(self, S: np.ndarray, W: np.ndarray, gamma: float):
        self.support, self.weights, self.gamma = S, W, gamma
        # The last column sums the size of all terms, to which the errors are in proportion.
        self.rough = KernelSums(S, gamma, np.column_stack([W, np.abs(W).max(axis=1)]), np.float32) if len(S) else None
        self.longest = float(np.sqrt(np.einsum("ij,ij->i", S, S).max())) if len(S) else 0.0

    def __call__(self, X: np.ndarray) -> np.ndarray:
        if self.rough is None:
            return np.zeros(len(X), np.int64)
        sums = self.rough(X)
        decisions, size = sums[:, :-1], sums[:, -1]
        best = np.argmax(decisions, axis=1)
        if decisions.shape[1] > 1:
            top = np.partition(decisions, -2, axis=1)[:, -2:]
            # Of an exponent's terms, of the exponential, and of the sum over a tile.
            reach = self.gamma * (np.sqrt(np.einsum("ij,ij->i", X, X)) + self.longest) ** 2
            error = 2.0 ** -23 * ((X.shape[1] + 4) * reach + TILE)
            # Terms too small for single precision are below 1e-37 each.
            close = np.flatnonzero(~(top[:, 1] - top[:, 0] > 4 * error * size + 1e-30))
            if len(close):
                best[close] = np.argmax(kernel_times(X[close], self.support, self.gamma, self.weights), axis=1)
        return best


def dual_weights(X: np.ndarray, Y: np.ndarray, gamma: float, cost: float, rounds: int) -> np.ndarray:
    """Dual weights (n x C) of the rows of X after ``rounds`` rounds from zero.

    The kernel is symmetric, so only tiles on and above its diagonal are computed: each
    serves its rows and, turned, its columns.
    """
    left, right, held, used = _left(X, gamma), _right(X, gamma), {}, 0
    places = [(i, j) for i in range(0, len(X), TILE) for j in range(i, len(X), TILE)]

    def tile(i: int, j: int) -> np.ndarray:
        return _kernel(left[i:i + TILE], right[:, j:j + TILE])

    for place in places:
        if used + 8 * TILE * TILE > KERNEL_BYTES:
            break
        held[place] = tile(*place)
        used += held[place].nbytes

    def times(V: np.ndarray) -> np.ndarray:
        out = np.zeros_like(V)
        for i, j in places:
            k = held[i, j] if (i, j) in held else tile(i, j)
            out[i:i + TILE] += k @ V[j:j + TILE]
            if i != j:
                out[j:j + TILE] += k.T @ V[i:i + TILE]
        return out

    largest = float(times(np.ones((len(X), 1))).max())
    alpha = np.zeros_like(Y)
    for _ in range(rounds):
        alpha = np.clip(alpha + (1.0 - Y * times(alpha * Y)) / largest, 0.0, cost)
    return alpha


def signs(labels: np.ndarray, classes: int) -> np.ndarray:
    """n x C matrix of +1 (label is c) and -1."""
    y = -np.ones((len(labels), classes))
    y[np.arange(len(labels)), labels.astype(int)] = 1.0
    return y


@dataclass
class TrainSet:
    """A group's training rows as arrays, in id order."""
    ids: np.ndarray
    X: np.ndarray
    Y: np.ndarray  # +-1, n x C


@dataclass
class SVMModel:
    """Support rows per group: features, and alpha * y per class (n_sv x C)."""
    support: dict[str, tuple[np.ndarray, np.ndarray, np.ndarray]]  # ids, X, alpha*y
    gamma: dict[str, float]


def fit_waves(rows: DataFrame, max_fit_rows: int = MAX_FIT_ROWS, group: str = "dataset",
              id_col: str = "specimen_id") -> list[tuple[list[str], DataFrame]]:
    """``rows`` cut to ``max_fit_rows`` per group, in waves of whole groups with their names."""
    sizes = {r[group]: min(r["count"], max_fit_rows) for r in rows.groupBy(group).count().collect()}
    if any(n == max_fit_rows for n in sizes.values()):
        rows = first_draws(rows.withColumn("_u", order_key(42, id_col)), group, "_u", id_col, max_fit_rows).drop("_u").checkpoint()
    waves, total = [[]], 0
    for g, n in sorted(sizes.items(), key=lambda x: (x[1], str(x[0]))):
        if total + n > WAVE_ROWS and waves[-1]:
            waves.append([])
            total = 0
        waves[-1].append(g)
        total += n
    return [(waves[0], rows)] if len(waves) == 1 else [(w, rows.filter(F.col(group).isin(w))) for w in waves]


def fit_exact(rows: DataFrame, k_of: dict[str, int], gamma: float | dict = 0.1,
              cost: float | dict = 1.0, rounds: int = 100, group: str = "dataset",
              id_col: str = "specimen_id", label: str = "label", max_fit_rows: int = MAX_FIT_ROWS):
    """Dual weights per group after ``rounds`` rounds, for any number of groups.

    Returns (train sets, alphas, gammas) by group; the alphas are an n x C matrix
    in the train set's row order.
    """
    ship_package(rows.sparkSession)
    gammas, costs = (v if isinstance(v, dict) else dict.fromkeys(k_of, v) for v in (gamma, cost))
    sets, alphas = {}, {}

    def fit_group(batches):
        table = pa.Table.from_batches(batches) if (batches := list(batches)) else None
        if table is not None and len(table):
            table = table.sort_by("id")
            g = table.column("grp")[0].as_py()
            X = np.stack(table.column("features").to_numpy()).astype(float)
            weights = dual_weights(X, signs(table.column("label").to_numpy(), k_of[g]), gammas[g], costs[g], rounds)
            yield from table.append_column("alpha", pa.array(weights.tolist(), pa.list_(pa.float64()))).combine_chunks().to_batches()

    for groups, wave in fit_waves(rows, max_fit_rows, group, id_col):
        if not groups:
            continue
        place = F.create_map(*[F.lit(x) for pair in zip(groups, range(len(groups))) for x in pair])
        # One partition for each group.
        fitted = (wave.select(F.col(group).alias("grp"), F.col(id_col).cast("bigint").alias("id"), "features", F.col(label).cast("int").alias("label"))
                  .repartitionById(len(groups), place[F.col("grp")])
                  .mapInArrow(fit_group, "grp string, id bigint, features array<double>, label int, alpha array<double>").toArrow())
        names = fitted.column("grp").combine_chunks().dictionary_encode()
        for k, g in enumerate(names.dictionary.to_pylist()):
            own = fitted.take(np.flatnonzero(names.indices.to_numpy() == k)).sort_by("id")
            sets[g] = TrainSet(own.column("id").to_numpy(), np.stack(own.column("features").to_numpy()).astype(float),
                               signs(own.column("label").to_numpy(), k_of[g]))
            alphas[g] = np.stack(own.column("alpha").to_numpy()).astype(float)
    return sets, alphas, {g: gammas[g] for g in sets}


def support_model(sets: dict[str, TrainSet], alphas: dict[str, np.ndarray],
                  gammas: dict[str, float]) -> SVMModel:
    """Rows with a positive weight for some class, with alpha * y."""
    support = {}
    for g, ts in sets.items():
        keep = np.any(alphas[g] > 0, axis=1)
        support[g] = (ts.ids[keep], ts.X[keep], (alphas[g] * ts.Y)[keep])
    return SVMModel(support, gammas)


def decisions(rows: DataFrame, model: SVMModel, group: str = "dataset",
              id_col: str = "specimen_id") -> DataFrame:
    """Per row: the decision per class and the predicted class."""
    sc = rows.sparkSession.sparkContext
    ship_package(rows.sparkSession)
    model_b = sc.broadcast(model)

    def run(batches):
        m = model_b.value
        for b in batches:
            ids, groups, decs, preds = [], [], [], []
            for g, idx, X in partials.group_matrices(b, group):
                if g not in m.support:
                    continue
                _, S, w = m.support[g]
                dec = kernel_times(X, S, m.gamma[g], w) if len(S) else np.zeros((len(idx), w.shape[1]))
                ids.append(partials.column_numpy(b, id_col, idx))
                groups += [g] * len(idx)
                decs += dec.tolist()
                preds.append(np.argmax(dec, axis=1))
            if groups:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(ids), pa.int64()), pa.array(groups, pa.string()),
                     pa.array(decs, pa.list_(pa.float64())),
                     pa.array(np.concatenate(preds).astype(np.int32), pa.int32())],
                    names=[id_col, group, "decision", "prediction"])
    schema = f"{id_col} bigint, {group} string, decision array<double>, prediction int"
    return rows.select(id_col, group, "features").mapInArrow(run, schema)
