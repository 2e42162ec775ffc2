"""Draws of k-means seeds for many ids at once."""

import numpy as np

from tabvote.functions.hashing import hashed_uniform_py, hashed_uniforms
from tabvote.operators import kmeans


def test_draws_equal_those_of_single_ids():
    ids = np.array([0, 9, -3, 2 ** 63 - 1, -2 ** 63])
    assert hashed_uniforms(ids, "42:seed:3").tolist() == [hashed_uniform_py(42, "seed", 3, i) for i in ids.tolist()]


def test_each_group_draws_by_its_own_seed(spark):
    rows = spark.createDataFrame([(i, g, [float(i % 97)]) for i in range(300) for g in "ab"], "specimen_id long, dataset string, features array<double>")
    found = kmeans.seed(rows, {"a": 1, "b": 1}, 1, {"a": 5, "b": 6})
    assert {g: s[0][0] for g, s in found.items()} == {g: min(range(300), key=lambda i: hashed_uniform_py(n, "seed", 0, i)) for g, n in (("a", 5), ("b", 6))}
