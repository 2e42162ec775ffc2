"""The fits and the scoring pass over large tables: how often rows are read, and that
shortcuts give the exact rows."""

import numpy as np
from pyspark.sql import functions as F

from tabvote.functions.hashing import hashed_uniform, hashed_uniform_py, order_key
from tabvote.operators import kmeans
from tabvote.operators.ordering import first_draws, smallest_per_group
from tabvote.plans import ensemble_jobs, svm_jobs


def points(spark, n, first_id=0, group="a"):
    rng = np.random.default_rng(3)
    X, labels = rng.normal(size=(n, 2)), rng.integers(0, 2, n)
    return spark.createDataFrame([(group, first_id + i, X[i].tolist(), int(labels[i]), 2, "train" if i % 4 else "test") for i in range(n)],
                                 "dataset string, specimen_id long, features array<double>, label int, n_classes int, split string")


def test_rows_are_chosen_before_the_members_score_them(spark):
    rows = points(spark, 60)
    fitted = ensemble_jobs.fit_members(rows.filter("split = 'train'"), 2, {"a": (2, 2)}, epochs=2, svm_rounds=2)
    test = ensemble_jobs.evaluate(spark, rows, 2, 2, fitted, None)
    plan = test._jdf.queryExecution().optimizedPlan().toString()
    assert "MapInArrow" in plan and "= test" in plan[plan.index("MapInArrow"):]
    assert test.count() == 15


def test_seeds_keep_large_ids_and_the_draw(spark):
    start = 2 ** 60 + 1
    rows = points(spark, 40, start)
    (first, point), (second, _) = kmeans.seed(rows, {"a": 2}, 2)["a"]
    features = {r["specimen_id"]: np.array(r["features"]) for r in rows.collect()}
    assert first == min(features, key=lambda i: hashed_uniform_py(42, "seed", 0, i)) and (features[first] == point).all()
    score = {i: -np.log(hashed_uniform_py(42, "seed", 1, i)) / np.sum((x - point) ** 2) for i, x in features.items() if i != first}
    assert second == min(score, key=score.get)


def test_first_draws_are_the_smallest_keys_of_every_group(spark):
    # Group "b" repeats few ids, so its keys are not spread evenly.
    ids = spark.range(5000).select(F.lit("a").alias("g"), "id").unionByName(spark.range(5000).select(F.lit("b").alias("g"), (F.col("id") % 3).alias("id")))
    for key in (order_key(42, "id"), hashed_uniform(42, "lm", F.col("id"))):
        keyed = ids.withColumn("key", key)
        got, want = (sorted(map(tuple, d.select("g", "id").collect())) for d in (
            first_draws(keyed, "g", "key", "id", 20), smallest_per_group(keyed, ["g"], ["key", "id"], 20)))
        assert got == want and len(got) == 40


def test_kernel_values_come_from_matrices(spark):
    rows = points(spark, 30)
    X = np.array([r["features"] for r in rows.orderBy("specimen_id").collect()])
    found = svm_jobs.landmark_kernels(rows, {"a": (np.arange(5), X[:5])}).collect()
    got = {(r["specimen_id"], r["landmark_id"]): r["k"] for r in found}
    assert len(found) == len(got) == 150 and all(got[i, i] == 1.0 for i in range(5))
    want = np.exp(-0.1 * ((X[:, None] - X[None, :5]) ** 2).sum(axis=2))
    assert np.allclose([[got[i, j] for j in range(5)] for i in range(30)], want, atol=1e-14)
