"""Small cases computed by hand: ties, empty clusters, zero denominators and
odd input lines."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabvote.functions import decimal_floor, hashed_uniform, hashed_uniform_py
from tabvote.operators import ensemble, kmeans, mlp, svm
from tabvote.operators.feed import parse
from tabvote.operators.metrics import class_metrics, confusion_matrix, scorecard
from tabvote.operators.perf_logs import metrics_long, metrics_wide, records
from tabvote.operators.scaling import apply_minmax, apply_standardizer, fit_minmax, fit_standardizer
from tabvote.operators.stats import feature_stats


@pytest.fixture(scope="module")
def three_rows(spark):
    return spark.createDataFrame(
        [(1, "g", [1.0, 10.0, 5.0]), (2, "g", [2.0, 20.0, 5.0]), (3, "g", [3.0, 30.0, 5.0])],
        "specimen_id long, dataset string, features array<double>")


def test_mean_and_population_std(three_rows):
    r = feature_stats(three_rows, ["dataset"], 3, ("mean", "std")).first()
    assert r["mean"] == pytest.approx([2, 20, 5])
    assert r["std"] == pytest.approx([0.816497, 8.164966, 0], abs=1e-6)


def test_standardize_constant_feature_becomes_zero(three_rows):
    stats = fit_standardizer(three_rows, ["dataset"], 3)
    out = {r["specimen_id"]: r["features"]
           for r in apply_standardizer(three_rows, stats, ["dataset"], 3).collect()}
    assert out[1] == pytest.approx([-1.224745, -1.224745, 0], abs=1e-6)


def test_minmax_keeps_constant_feature(three_rows):
    stats = fit_minmax(three_rows, ["dataset"], 3)
    out = {r["specimen_id"]: r["features"]
           for r in apply_minmax(three_rows, stats, ["dataset"], 3).collect()}
    assert out[1] == pytest.approx([0, 0, 5])
    assert out[2] == pytest.approx([0.5, 0.5, 5])
    assert out[3] == pytest.approx([1, 1, 5])


def test_split_size_is_computed_in_decimal(spark):
    df = spark.createDataFrame([(150, 0.8), (7, 0.5), (100, 0.29)], "n long, r double")
    got = [r[0] for r in df.select(decimal_floor(F.col("n"), F.col("r"))).collect()]
    assert got == [120, 3, 29]
    assert [r[0] for r in spark.range(1).select(decimal_floor(F.lit(100), 0.29)).collect()] == [29]


def test_hashed_uniform_same_in_spark_and_python(spark):
    assert hashed_uniform_py(42, 7) == pytest.approx(0.32816208142321557, abs=1e-15)
    got = spark.range(1).select(hashed_uniform(42, 7)).first()[0]
    assert got == pytest.approx(0.32816208142321557, abs=1e-15)


def test_kmeans_tie_goes_to_lowest_cluster_and_empty_cluster_stays(spark):
    rows = spark.createDataFrame([(i, "g", [float(x)]) for i, x in enumerate([0, 2, 4])],
                                 "specimen_id long, dataset string, features array<double>")
    cents = {"g": np.array([[1.0], [3.0], [100.0]])}
    table = kmeans.centroid_table(spark, cents)
    got = sorted((r["specimen_id"], r["cluster"]) for r in
                 kmeans.with_assignment(rows, table, 3, 1).collect())
    assert [c for _, c in got] == [0, 0, 1]
    new, move, _ = kmeans.lloyd_step(rows, cents, 1)["g"]
    assert new.ravel().tolist() == [1.0, 4.0, 100.0]
    assert move == 1.0


def test_cluster_class_ties_and_empty_cluster(spark):
    assigned = spark.createDataFrame([("g", 0, 2), ("g", 0, 1)],
                                     "dataset string, cluster int, label int")
    got = {r["cluster"]: (r["class"], r["n"]) for r in kmeans.class_map(assigned, {"g": 2}).collect()}
    assert got == {0: (1, 2), 1: (0, 0)}


def test_rbf_kernel_value():
    k = svm.kernel_block(np.array([[0.0, 0.0]]), np.array([[3.0, 4.0], [0.0, 0.0]]), 0.1)
    assert k[0, 0] == pytest.approx(0.082085, abs=1e-6)
    assert k[0, 1] == 1.0


def test_network_first_argmax():
    assert mlp.first_argmax(np.array([[0.0, 0.0, 0.0], [0.0, 2.0, 2.0]])).tolist() == [0, 1]


def _votes_table(spark):
    # Five training rows of class 0: svm right on 4, network and k-means on 2.
    train = [(i, "g", "train", 0, 3, 0 if i < 4 else 1, 0 if i < 2 else 1, 0 if i < 2 else 2)
             for i in range(5)]
    test = [(10, "g", "test", 2, 3, 2, 1, 1), (11, "g", "test", 0, 3, 0, 1, 2)]
    return spark.createDataFrame(
        train + test, "specimen_id long, dataset string, split string, label int, n_classes int, "
                      "svm int, network int, kmeans int")


def test_weights_and_tied_vote(spark):
    rows = _votes_table(spark)
    w = ensemble.member_weights(rows.filter("split = 'train'")).first()
    assert (w["weight_svm"], w["weight_network"], w["weight_kmeans"]) == pytest.approx(
        (0.5, 0.25, 0.25))
    voted = {r["specimen_id"]: r["ensemble"] for r in ensemble.vote(
        rows.filter("split = 'test'"), ensemble.member_weights(rows.filter("split = 'train'")),
        3).collect()}
    assert voted == {10: 1, 11: 0}


def test_equal_weights_when_every_member_is_wrong(spark):
    rows = spark.createDataFrame([(1, "g", 0, 3, 1, 2, 1)],
                                 "specimen_id long, dataset string, label int, n_classes int, "
                                 "svm int, network int, kmeans int")
    w = ensemble.member_weights(rows).first()
    assert (w["weight_svm"], w["weight_network"], w["weight_kmeans"]) == pytest.approx(
        (1 / 3, 1 / 3, 1 / 3))


def test_confusion_precision_recall_f1(spark):
    labels, preds = [0, 0, 1, 1, 2, 2], [0, 1, 1, 1, 0, 1]
    rows = spark.createDataFrame([(1, i, lab, p, 3) for i, (lab, p) in enumerate(zip(labels, preds))],
                                 "run_id long, specimen_id long, label int, prediction int, "
                                 "n_classes int")
    cm = {(r["label"], r["prediction"]): r["n"] for r in confusion_matrix(rows, ["run_id"]).collect()}
    assert [[cm[(i, j)] for j in range(3)] for i in range(3)] == [[1, 1, 0], [0, 2, 0], [1, 1, 0]]
    per = {r["class"]: r for r in class_metrics(confusion_matrix(rows, ["run_id"]), ["run_id"]).collect()}
    assert [per[c]["precision"] for c in range(3)] == pytest.approx([0.5, 0.5, 0])
    assert [per[c]["recall"] for c in range(3)] == pytest.approx([0.5, 1, 0])
    assert [per[c]["f1"] for c in range(3)] == pytest.approx([0.5, 0.666667, 0], abs=1e-6)
    assert scorecard(rows, ["run_id"]).first()["accuracy"] == 0.5


def test_log_values_units_and_dropped_values(spark):
    # A made-up log for the test.
    body = ("Accuracy: 0.5\r\nClassifier: SVM\nTraining Time: 0.156s\nMemory Usage: 12.5MB\n"
            "Latency: 12ms\nCoverage: 95%\nAccuracy: n/a\nAccuracy: 0.9\nAccuracy: 0.95\n"
            "Note: a: b\nRecall:0.3\nClassifier: Réseau : x\nPrecision: NaN\n")
    logs = spark.createDataFrame([(1, "f.txt", body)], "log_id long, file_path string, body string")
    recs = records(logs)
    wide = {r["record_no"]: r for r in metrics_wide(recs, metrics_long(recs)).collect()}
    assert wide[0]["classifier"] is None and wide[0]["accuracy"] == 0.5
    assert wide[1]["classifier"] == "SVM"
    assert wide[1]["training_time"] == pytest.approx(0.156)
    assert wide[1]["memory_usage"] == pytest.approx(12.5)
    assert wide[1]["accuracy"] == pytest.approx(0.95)
    assert wide[2]["classifier"] == "Réseau"
    assert math.isnan(wide[2]["precision"])
    metrics = {r["metric"] for r in metrics_long(recs).collect() if r["record_no"] == 1}
    assert metrics == {"Training Time", "Memory Usage", "Accuracy"}


def test_log_without_leading_metrics_numbers_headers_from_zero(spark):
    body = "\nKey:1\nClassifier: A\nAccuracy: 0.1\nClassifier: B\n"
    logs = spark.createDataFrame([(1, "f.txt", body)], "log_id long, file_path string, body string")
    got = sorted((r["record_no"], r["classifier"]) for r in records(logs).collect())
    assert got == [(0, "A"), (1, "B")]


def test_feed_line_reasons(spark):
    dims = spark.createDataFrame([("ds", 2, ["Morph-alba", "Ökotyp-x"])],
                                 "dataset string, n_features int, class_names array<string>")
    # Made-up raw lines for the test, one per kind of defect.
    lines = [(1, "1.5,2,Morph-alba"), (2, "1.5, 2 ,Ökotyp-x\r"), (3, "   "), (4, "1.5,Morph-alba"),
             (5, "1.5,NA,Morph-alba"), (6, "1.5,5.1cm,Morph-alba"), (7, "1,2, Morph-alba"),
             (8, "1,2,Morph-alba,extra"), (9, "1,2,MORPH-ALBA"), (10, "\r"), (11, "1.2.3,4,Morph-alba"),
             (12, "length,width,class")]
    df = spark.createDataFrame([(i, f"landing/ds/2026-01-01/a.csv", i, line) for i, line in lines],
                               "line_id long, file_path string, line_no long, line string")
    got = {r["line_id"]: (r["reason"], r["label"]) for r in parse(df, dims).collect()}
    assert got[1] == (None, 0) and got[2] == (None, 1)
    assert got[3][0] == "blank" and got[10][0] == "blank"
    assert got[4][0] == "too_few_fields"
    assert {got[i][0] for i in (5, 6, 11, 12)} == {"malformed_number"}
    assert {got[i][0] for i in (7, 8, 9)} == {"unknown_class"}
