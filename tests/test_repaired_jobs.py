"""Hand-made cases: strict JSON, late batches, id order, incomplete rows, and tuning of members."""

import os

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from tabvote.operators.ordering import positional_split
from tabvote.plans import ensemble_jobs, results_jobs, runs, tuning_jobs


def test_text_after_a_document_is_rejected(spark):
    good = ['{"accuracy": {"a": 0.5}}', ' {"accuracy": {}}\n', '{"x": "} junk}"}', "{}"]
    bad = ['{"a":1}{"a":1}', '{"a":1} junk}', '{},{}', '{},"x":{}', '{}] junk [{}', '{"a":', "[{}]", "5", "", "{}}"]
    docs = spark.createDataFrame([(k, 1, "f", b) for k, b in enumerate(good + bad)], "doc_id long, run_id long, file_path string, body string")
    assert {r.doc_id for r in results_jobs.parsed_docs(docs).where("parsed").collect()} == set(range(len(good)))


def test_an_older_batch_replaces_nothing(spark, sf001, tmp_path):
    table = spark.read.parquet(f"{sf001}/predictions.parquet")
    parts = {"new": table, "old": table.where("arrived_at < '2026-03-15'").withColumn("prediction", F.lit(7))}
    for name, rows in parts.items():
        rows.write.parquet(str(tmp_path / name / "predictions.parquet"))
    first = runs.prediction_dedup_current(spark, str(tmp_path / "new"), str(tmp_path / "out")).collect()
    late = first and runs.prediction_dedup_current(spark, str(tmp_path / "old"), str(tmp_path / "out"))
    newer = {(r.run_id, r.specimen_id, r.member): r.pred_id for r in first}
    assert {(r.run_id, r.specimen_id, r.member): r.pred_id for r in late.collect()} == newer


def test_split_in_id_order(spark):
    ids = list(range(-50, 400)) + [2 ** 62 + k for k in range(50)]
    rows = spark.createDataFrame([(i, "a" if i % 3 else "b") for i in ids], "specimen_id long, dataset string").repartition(4)
    got = {r.specimen_id: (r.pos, r.split) for r in positional_split(rows).collect()}
    for group in (0, 1):
        own = sorted(i for i in ids if bool(i % 3) == bool(group))
        assert [got[i] for i in own] == [(k, "train" if k < int(len(own) * 0.8) else "test") for k in range(len(own))]


def test_incomplete_rows_have_a_reason(spark):
    rows = [(1, [1.0, 2.0], 0), (2, [1.0], 0), (3, None, 1), (4, [1.0, float("nan")], 1), (5, [1.0, 2.0], 2), (6, [1.0, 2.0], None)]
    table = spark.createDataFrame(rows, "id long, features array<double>, label int")
    got = {r.id: r.reason for r in ensemble_jobs.incomplete_rows(table, 2, 2).collect()}
    assert got == {2: "wrong_length", 3: "bad_features", 4: "bad_features", 5: "bad_label", 6: "bad_label"}


def test_member_tuning(spark, tmp_path):
    """Made-up measurements of two datasets, one of them with a single train row."""
    rng = np.random.default_rng(5)
    rows = []
    for k in range(150):
        label = int(rng.integers(0, 3))
        x = rng.normal(size=3) * 0.4
        x[label] += 3.0
        rows.append((k, "big", [float(v) for v in x], label))
    rows += [(900, "tiny", [1.0, 2.0], 0), (901, "tiny", [2.0, 2.0], 1)]
    spark.createDataFrame(rows, "specimen_id long, dataset string, features array<double>, label int").write.parquet(str(tmp_path / "specimens.parquet"))
    names = [("big", 3, ["a", "b", "c"], ["x", "y", "z"]), ("tiny", 2, ["a", "b"], ["x", "y"])]
    spark.createDataFrame(names, "dataset string, n_features int, class_names array<string>, feature_names array<string>").write.parquet(
        str(tmp_path / "datasets.parquet"))
    got = tuning_jobs.member_tuning(spark, str(tmp_path), str(tmp_path / "out")).toPandas()
    assert len(got) == 12 and set(got.dataset) == {"big"} and set(got.n_train) == {120}
    for member, own in got.groupby("member"):
        order = own.assign(other=own.scaler != "standard").sort_values(["cv_accuracy", "other", "setting"], ascending=[False, True, True])
        assert order.chosen.tolist() == [True, False, False, False]
        assert order.test_accuracy.notna().tolist() == order.chosen.tolist() and order.test_accuracy.iloc[0] > 0.85
        saved = str(tmp_path / "out" / f"{member}-{order.scaler.iloc[0]}")
        assert os.path.isdir(saved) and len(PipelineModel.load(saved).stages) == 2
