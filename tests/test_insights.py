"""Exchanged features and training shares, on made-up measurements."""

import hashlib
import math

import numpy as np
import pytest

from tabvote.plans import insight_jobs


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Feature x tells the class, y is noise and z is constant; one dataset has a single row."""
    folder, rng, rows = tmp_path_factory.mktemp("tables"), np.random.default_rng(2), []
    for k in range(101):
        label = k % 2
        rows.append((k, "leaf", [float(rng.normal() * 0.3 + 4 * label), float(rng.normal()), 5.0], label))
    rows.append((900, "one", [1.0], 0))
    spark.createDataFrame(rows, "specimen_id long, dataset string, features array<double>, label int").write.parquet(f"{folder}/specimens.parquet")
    names = [("leaf", 3, ["a", "b"], ["x", "y", "z"]), ("one", 1, ["a", "b"], ["x"])]
    spark.createDataFrame(names, "dataset string, n_features int, class_names array<string>, feature_names array<string>").write.parquet(
        f"{folder}/datasets.parquet")
    return str(folder)


def test_values_come_from_the_next_row(spark):
    rows = {k: [float(k), k + 0.5] for k in range(40)}
    frame = spark.createDataFrame([(k, "leaf", f, k, 50) for k, f in rows.items()],
                                  "specimen_id long, dataset string, features array<double>, label int, n_classes int")
    order = sorted(rows, key=lambda k: (hashlib.md5(f"7:{k}".encode()).hexdigest(), k))
    follows = dict(zip(order, order[1:] + order[:1]))
    got = {(r.label, r.feature_idx): r.features for r in insight_jobs.exchanged_features(frame).collect()}
    assert len(got) == 120
    for k, own in rows.items():
        other = rows[follows[k]]
        assert [got[k, j] for j in (-1, 0, 1)] == [own, [other[0], own[1]], [own[0], other[1]]]


def test_feature_importance(spark, tables):
    got = sorted(insight_jobs.feature_importance(spark, tables).collect(), key=lambda r: r.feature_idx)
    assert [(r.dataset, r.feature_name, r.n_test) for r in got] == [("leaf", name, 21) for name in "xyz"]
    assert got[0].rank == 1 and got[0].importance > 0.2 and got[2].importance == 0 and {r.rank for r in got} == {1, 2, 3}
    assert len({r.accuracy for r in got}) == 1 and got[0].accuracy > 0.9


def test_learning_curve(spark, tables):
    got = sorted(insight_jobs.learning_curve(spark, tables, (0.1, 0.29, 1.0, 0.999)).collect(), key=lambda r: r.share)
    assert [(r.dataset, r.share, r.n_fit, r.n_test) for r in got] == [
        ("leaf", s, math.ceil(round(s * 80, 6)), 21) for s in (0.1, 0.29, 0.999, 1.0)]
    assert (got[2].fit_accuracy, got[2].test_accuracy) == (got[3].fit_accuracy, got[3].test_accuracy)
    assert got[3].test_accuracy > 0.9
