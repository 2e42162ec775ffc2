"""Per-partition partial sums computed on Arrow batches, merged by Spark.

Iterative learners (the network's epochs, the SVM's rounds) need, per group,
sums over all rows of dense matrix products.  Each task turns its Arrow
batches into NumPy matrices, one per group present in the task, and emits one
row per group with the flattened partial sums.  Spark then adds the partial
rows by group: map-side combined, so a hot group costs one small row per task,
never a task holding the group.

The model travels in the task closure.  It is bounded by the dictionary: a
few hundred numbers per group, or for the exact SVM the dual weights of at
most ``MAX_FIT_ROWS`` rows per group.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabvote.session import ship_package

PARTIAL_SCHEMA = "grp string, part int, v array<double>"
BLOCK_ROWS = 500_000   # rows of a task that are packed together
PART_ROWS = 4096       # rows of a block that are computed on at a time


def group_matrices(batch: pa.RecordBatch, group: str, features: str = "features"):
    """Yield (group value, row indexes, feature matrix) for each group of a batch.

    Rows of one group have equal feature length (validated upstream).
    """
    keys = batch.column(group).dictionary_encode()
    codes, feats = keys.indices.to_numpy(), batch.column(features)
    order = np.argsort(codes, kind="stable")
    bounds = np.searchsorted(codes[order], np.arange(len(keys.dictionary) + 1))
    for k, g in enumerate(keys.dictionary.to_pylist()):
        idx = order[bounds[k]:bounds[k + 1]]
        sub = feats.take(pa.array(idx))
        flat = np.asarray(sub.flatten().to_numpy(zero_copy_only=False), dtype=np.float64)
        yield str(g), idx, flat.reshape(len(idx), flat.size // len(idx))


def packed(rows: DataFrame, group: str, columns: tuple = (), features: str = "features") -> DataFrame:
    """``rows`` as one block per task and group, for loops that read them many times.

    A block holds its rows' features as one matrix of doubles and each of ``columns``, which
    are numbers or truth values, as a vector of doubles, so a pass converts no single rows.
    A task cuts its rows after ``BLOCK_ROWS``.
    """
    names = [c if isinstance(c, str) else f"c{k}" for k, c in enumerate(columns)]

    def pack(waiting: list[pa.RecordBatch]) -> pa.RecordBatch:
        batch = pa.Table.from_batches(waiting).combine_chunks().to_batches()[0]
        blocks = [(g, len(idx), X.tobytes(), *[column_numpy(batch, n, idx).astype(np.float64).tobytes() for n in names])
                  for g, idx, X in group_matrices(batch, group, features)]
        kinds = [pa.string(), pa.int64(), pa.binary(), *[pa.binary()] * len(names)]
        return pa.RecordBatch.from_arrays([pa.array(v, k) for v, k in zip(zip(*blocks), kinds)], names=["grp", "n", "x", *names])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = []
        for b in batches:
            if b.num_rows:
                waiting.append(b)
            if sum(w.num_rows for w in waiting) >= BLOCK_ROWS:
                yield pack(waiting)
                waiting = []
        if waiting:
            yield pack(waiting)

    ship_package(rows.sparkSession)
    chosen = [(F.col(c) if isinstance(c, str) else c).cast("double").alias(n) for c, n in zip(columns, names)]
    return rows.select(group, features, *chosen).mapInArrow(run, ", ".join(["grp string, n long, x binary", *[f"{n} binary" for n in names]]))


def block_matrices(batch: pa.RecordBatch):
    """Yield (group value, a matrix for each column with a row for each packed row) of the blocks of a batch."""
    for k, (g, n) in enumerate(zip(batch.column("grp").to_pylist(), batch.column("n").to_pylist())):
        yield g, [np.frombuffer(batch.column(c)[k].as_buffer(), np.float64).reshape(n, -1) for c in batch.schema.names[2:]]


def block_parts(batch: pa.RecordBatch):
    """Yield (group value, feature matrix, vectors of the other columns), at most ``PART_ROWS`` rows at a time."""
    for g, (X, *others) in block_matrices(batch):
        for i in range(0, len(X), PART_ROWS):
            yield g, X[i:i + PART_ROWS], [v[i:i + PART_ROWS, 0] for v in others]


def column_numpy(batch: pa.RecordBatch, name: str, idx: np.ndarray) -> np.ndarray:
    return batch.column(name).take(pa.array(idx)).to_numpy(zero_copy_only=False)


def partial_rows(sums: dict[tuple[str, int], np.ndarray]) -> pa.RecordBatch:
    keys = list(sums)
    return pa.RecordBatch.from_arrays(
        [pa.array([k[0] for k in keys], pa.string()),
         pa.array([k[1] for k in keys], pa.int32()),
         pa.array([sums[k].astype(np.float64).ravel().tolist() for k in keys],
                  pa.list_(pa.float64()))],
        names=["grp", "part", "v"])


# Largest partial table (tasks x groups x vector length, in doubles) that is
# added up on the driver; above it Spark adds the partial rows by key.
DRIVER_MERGE_MAX = 1 << 22


def summed(rows: DataFrame, per_batch: Callable[[pa.RecordBatch, dict], None],
           vector_len: int | None = None, groups: int | None = None,
           partitions: int | None = None) -> dict[tuple[str, int], np.ndarray]:
    """Run ``per_batch(batch, acc)`` over every Arrow batch, where it adds its
    partial sums into ``acc[(group, part)]``; return the totals by key.

    Each task emits at most one row per key.  When the caller states the
    vector length and group count (and, in loops, the partition count, to
    skip planning it again) and tasks x groups x length is at most
    ``DRIVER_MERGE_MAX``, the partial rows come to the driver as Arrow and are
    added there (one stage).  Otherwise they are exploded and summed per
    (group, part, position) by a hash aggregate spread over the cluster, and
    only the totals reach the driver.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        acc: dict[tuple[str, int], np.ndarray] = {}
        for b in batches:
            per_batch(b, acc)
        if acc:
            yield partial_rows(acc)

    ship_package(rows.sparkSession)
    partial = rows.mapInArrow(run, PARTIAL_SCHEMA)
    if vector_len is not None and groups is not None and partitions is None:
        partitions = rows.rdd.getNumPartitions()
    small = (vector_len is not None and groups is not None
             and partitions * groups * vector_len <= DRIVER_MERGE_MAX)
    if small:
        table = partial.toArrow()
        keys = table.column("grp").to_pylist()
        parts = table.column("part").to_pylist()
        vals = table.column("v").to_pylist()
        out: dict[tuple[str, int], np.ndarray] = {}
        for g, p, v in zip(keys, parts, vals):
            add(out, (g, p), np.asarray(v, dtype=np.float64))
        return out
    total = (partial.select("grp", "part", F.posexplode("v").alias("pos", "x"))
             .groupBy("grp", "part", "pos").agg(F.sum("x").alias("x")))
    cells: dict[tuple[str, int], dict[int, float]] = {}
    for r in total.collect():
        cells.setdefault((r["grp"], r["part"]), {})[r["pos"]] = r["x"]
    return {k: np.array([v[i] for i in range(len(v))]) for k, v in cells.items()}


def add(acc: dict, key, value: np.ndarray) -> None:
    if key in acc:
        acc[key] = acc[key] + value
    else:
        acc[key] = np.array(value, dtype=np.float64, copy=True)
