"""The network's passes over its rows: every row once, and the same sums as row by row."""

import numpy as np
from pyspark.sql import Row

from tabvote.operators import mlp
from tabvote.plans.common import SpecimenInputs
from tabvote.plans.mlp_jobs import split_standardized_all


def test_rows_that_repeat_an_id_are_trained_once(spark):
    datasets = spark.createDataFrame([Row(dataset="a", n_features=1, class_names=["x", "y"], n_classes=2)], "dataset string, n_features int, class_names array<string>, n_classes int")
    rows = spark.createDataFrame([(i // 2, "a", [float(i)], i % 2) for i in range(10)], "specimen_id long, dataset string, features array<double>, label int")
    split = split_standardized_all(SpecimenInputs(datasets, rows, 1, 2)).collect()
    assert sorted(r.split for r in split) == ["test"] * 2 + ["train"] * 8
    assert np.allclose(sorted(r.features[0] for r in split), (np.arange(10) - 4.5) / np.std(np.arange(10)))


def test_sums_of_an_epoch_are_those_of_its_rows():
    rng = np.random.default_rng(5)
    net, X, y = mlp.init_net(3, 4, 3), rng.normal(size=(50, 3)), rng.integers(0, 3, 50)
    want = np.zeros(3 + 3 * 4 + 4 + 4 * 3 + 3)
    for x, label in zip(X, y):
        h, o = (v[0] for v in mlp.forward(net, x[None]))
        r = o - (np.arange(3) == label)
        back = (net.W2 @ r) * (h > 0)
        want += np.concatenate([[1, 0.5 * r @ r, np.argmax(o) == label], np.outer(x, back).ravel(), back, np.outer(h, r).ravel(), r])
    assert np.allclose(mlp._sums(net, X, y, True, True), want)


def test_first_largest_output_with_ties_and_missing_numbers():
    o = np.array([[0.0, 2, np.nan, 1], [0, 2, 5, np.nan], [0, 3, np.nan, np.nan]])
    assert mlp._first_largest(o).tolist() == np.argmax(o, axis=0).tolist() == [0, 2, 0, 1]
