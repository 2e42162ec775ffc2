"""Versioned tables: upserts and latest-wins merges are safe to repeat."""

from tabvote.sources import store


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_merge_latest_keeps_the_newest_and_is_idempotent(spark, tmp_path):
    base = str(tmp_path / "t")
    schema = "k long, t long, v string"
    first = spark.createDataFrame([(1, 5, "a"), (2, 5, "b"), (2, 3, "old")], schema)
    store.merge_latest(spark, base, first, ["k"], ["t"])
    late = spark.createDataFrame([(1, 4, "late"), (2, 9, "new"), (3, 1, "c")], schema)
    once = _rows(store.merge_latest(spark, base, late, ["k"], ["t"]))
    twice = _rows(store.merge_latest(spark, base, late, ["k"], ["t"]))
    assert once == twice == [(1, 5, "a"), (2, 9, "new"), (3, 1, "c")]
    assert store.list_versions(spark, base) == [1, 2, 3]


def test_upsert_replaces_whole_keys(spark, tmp_path):
    base = str(tmp_path / "u")
    schema = "run long, model string, acc double"
    store.upsert(spark, base, spark.createDataFrame(
        [(1, "svm", 0.5), (1, "knn", 0.4), (2, "svm", 0.7)], schema), ["run"])
    out = store.upsert(spark, base, spark.createDataFrame([(1, "svm", 0.9)], schema), ["run"])
    assert _rows(out) == [(1, "svm", 0.9), (2, "svm", 0.7)]
