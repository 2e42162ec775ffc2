"""A one-hidden-layer ReLU network (ReLU outputs, no softmax), trained full
batch for every group at once.

Forward: ``h = relu(x W1 + b1)``, ``o = relu(h W2 + b2)``.  Per epoch, with
``r = o - onehot(label)`` over the n training rows of a group:
``e = r / n``, ``g = (e W2^T) * [h > 0]``; then W2 -= lr h^T e, b2 -= lr sum(e),
W1 -= lr x^T g, b1 -= lr sum(g).  The output error is not masked by the output
ReLU.  Initial weights are uniform in +-sqrt(2/fan_in) from hashed uniforms,
so a fit is repeatable on any cluster layout.

One epoch is one Spark job: each task multiplies its rows' matrices with
NumPy and emits per-group gradient sums, which are added by group.  The matrices
are kept as an RDD, which needs no query plan for each of these short jobs.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabvote.functions import hashed_uniform_py
from tabvote.operators import partials
from tabvote.session import ship_package

PARAMS = ("W1", "b1", "W2", "b2")


@dataclass
class Net:
    W1: np.ndarray  # d x H, indexed [input][hidden]
    b1: np.ndarray  # H
    W2: np.ndarray  # H x C, indexed [hidden][class]
    b2: np.ndarray  # C

    def copy(self) -> "Net":
        return Net(self.W1.copy(), self.b1.copy(), self.W2.copy(), self.b2.copy())

    def long_rows(self, group) -> list[tuple]:
        """(group, param, i, j, value) rows; biases have i = 0."""
        out = []
        for name in PARAMS:
            arr = getattr(self, name)
            if arr.ndim == 1:
                out += [(group, name, 0, j, float(v)) for j, v in enumerate(arr)]
            else:
                out += [(group, name, i, j, float(arr[i, j]))
                        for i in range(arr.shape[0]) for j in range(arr.shape[1])]
        return out


LONG_SCHEMA = "dataset string, param string, i int, j int, value double"


def init_net(d: int, hidden: int, classes: int, seed=42) -> Net:
    """W1[i][j] = (2u(seed,'w1',i,j)-1) sqrt(2/d); W2[j][c] = (2u(seed,'w2',j,c)-1)
    sqrt(2/hidden); zero biases."""
    s1, s2 = math.sqrt(2.0 / d), math.sqrt(2.0 / hidden)
    W1 = np.array([[(2 * hashed_uniform_py(seed, "w1", i, j) - 1) * s1 for j in range(hidden)]
                   for i in range(d)])
    W2 = np.array([[(2 * hashed_uniform_py(seed, "w2", j, c) - 1) * s2 for c in range(classes)]
                   for j in range(hidden)])
    return Net(W1, np.zeros(hidden), W2, np.zeros(classes))


def forward(net: Net, X: np.ndarray):
    h = np.maximum(0.0, X @ net.W1 + net.b1)
    o = np.maximum(0.0, h @ net.W2 + net.b2)
    return h, o


def first_argmax(o: np.ndarray) -> np.ndarray:
    """Index of the first largest output (np.argmax keeps the first)."""
    return np.argmax(o, axis=1)


def _train_and_test(block) -> list[tuple]:
    """The train rows of a packed block (group, part 0, features, labels) and its other rows (part 1)."""
    group, n, *columns = block
    X, y, trains = (np.frombuffer(c, np.float64).reshape(n, -1) for c in columns)
    t = trains[:, 0] > 0
    return [(group, part, X[rows], y[rows, 0]) for part, rows in ((0, t), (1, ~t)) if rows.any()]


def _epoch_sums(nets: dict[str, Net], history: bool):
    """Function adding up, for the blocks of a task, by group and part the row count, metric
    sums (zero without ``history``) and, of train rows, the gradient."""
    def run(blocks):
        acc: dict[tuple[str, int], np.ndarray] = {}
        for g, part, X, y in blocks:
            for i in range(0, len(X) if g in nets else 0, partials.PART_ROWS):
                rows = slice(i, i + partials.PART_ROWS)
                partials.add(acc, (g, part), _sums(nets[g], X[rows], y[rows], history, part == 0))
        return acc.items()
    return run


def _sums(net: Net, X: np.ndarray, y: np.ndarray, metrics: bool, gradient: bool) -> np.ndarray:
    """Row count, loss and correct predictions, then the gradient, summed over the rows of X.

    Units are rows of the matrices here and specimens their columns, so every step runs
    along memory however few units there are.
    """
    h = net.W1.T @ X.T
    h += net.b1[:, None]
    np.maximum(h, 0.0, out=h)
    r = net.W2.T @ h
    r += net.b2[:, None]
    np.maximum(r, 0.0, out=r)
    correct = np.count_nonzero(_first_largest(r) == y) if metrics else 0
    r -= np.arange(len(r))[:, None] == y
    sums = [[len(X), 0.5 * np.vdot(r, r) if metrics else 0.0, correct]]
    if gradient:
        back = net.W2 @ r
        back *= h > 0
        sums += [(back @ X).T.ravel(), back.sum(axis=1), (h @ r.T).ravel(), r.sum(axis=1)]
    return np.concatenate(sums)


def _first_largest(o: np.ndarray) -> np.ndarray:
    """``np.argmax(o, axis=0)``, computed along the rows of o."""
    top, found = o.max(axis=0), np.zeros(o.shape[1], np.int8 if len(o) < 128 else np.int64)
    for c in range(len(o) - 1, -1, -1):
        np.copyto(found, c, where=(o[c] == top) | np.isnan(o[c]))
    return found


def _apply(net: Net, vec: np.ndarray, lr: float) -> Net:
    d, H = net.W1.shape
    C = net.W2.shape[1]
    n = vec[0]
    pos = 3
    gW1 = vec[pos:pos + d * H].reshape(d, H); pos += d * H
    gb1 = vec[pos:pos + H]; pos += H
    gW2 = vec[pos:pos + H * C].reshape(H, C); pos += H * C
    gb2 = vec[pos:pos + C]
    return Net(net.W1 - lr * gW1 / n, net.b1 - lr * gb1 / n,
               net.W2 - lr * gW2 / n, net.b2 - lr * gb2 / n)


def fit(rows: DataFrame, nets: dict[str, Net], epochs: int | dict = 100,
        lr: float | dict = 0.1, group: str = "dataset", label: str = "label",
        split: str | None = None, history: bool = False):
    """Train every group's network on its rows (only split 'train' rows when
    ``split`` is given).

    Returns (nets, history rows).  With ``history``, each epoch e also yields
    (group, e, 'train'|'test', loss, accuracy) measured with the weights after
    update e; this costs one extra pass at the end.
    """
    trains = F.coalesce(F.col(split) == "train", F.lit(False)) if split else F.lit(True)
    data = (partials.packed(rows if history else rows.filter(trains), group, (label, trains)).rdd
            .flatMap(_train_and_test).persist(StorageLevel.MEMORY_AND_DISK))
    ep = epochs if isinstance(epochs, dict) else {g: epochs for g in nets}
    rates = lr if isinstance(lr, dict) else {g: lr for g in nets}
    nets = {g: n.copy() for g, n in nets.items()}
    hist: list[tuple] = []
    # Pass p runs with the weights after p updates; with history, one more
    # pass measures the weights of the last update.
    extra = 1 if history else 0
    parts = data.getNumPartitions()
    p = 0
    while True:
        active = {g for g in nets if p < ep[g] + extra}
        if not active:
            break
        vec = max(3 + n.W1.size + n.b1.size + n.W2.size + n.b2.size for n in nets.values())
        found = data.mapPartitions(_epoch_sums({g: nets[g] for g in active}, history))
        if parts * 2 * len(active) * vec > partials.DRIVER_MERGE_MAX:
            found = found.reduceByKey(np.add)
        sums: dict[tuple[str, int], np.ndarray] = {}
        for key, part_sums in found.collect():
            partials.add(sums, key, part_sums)
        for g in active:
            if history and p >= 1:
                for part, name in ((0, "train"), (1, "test")):
                    v = sums.get((g, part))
                    if v is not None and v[0] > 0:
                        hist.append((g, p, name, float(v[1] / v[0]), float(v[2] / v[0])))
            train_vec = sums.get((g, 0))
            if p < ep[g] and train_vec is not None and train_vec[0] > 0:
                nets[g] = _apply(nets[g], train_vec, rates[g])
        p += 1
    data.unpersist()
    return nets, hist


def scores(rows: DataFrame, nets: dict[str, Net], group: str = "dataset",
           id_col: str = "specimen_id") -> DataFrame:
    """Per row: the network outputs and the first argmax as ``prediction``."""
    def run(batches):
        for b in batches:
            ids, groups, outs, preds = [], [], [], []
            for g, idx, X in partials.group_matrices(b, group):
                net = nets.get(g)
                if net is None:
                    continue
                _, o = forward(net, X)
                ids.append(partials.column_numpy(b, id_col, idx))
                groups += [g] * len(idx)
                outs += o.tolist()
                preds.append(first_argmax(o))
            if groups:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(ids), pa.int64()), pa.array(groups, pa.string()),
                     pa.array(outs, pa.list_(pa.float64())),
                     pa.array(np.concatenate(preds).astype(np.int32), pa.int32())],
                    names=[id_col, group, "outputs", "prediction"])
    schema = f"{id_col} bigint, {group} string, outputs array<double>, prediction int"
    ship_package(rows.sparkSession)
    return rows.select(id_col, group, "features").mapInArrow(run, schema)
