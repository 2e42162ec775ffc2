"""Writes cut off by a crash, late input, and rows that must not go missing."""

import os

import numpy as np
from pyspark.sql import functions as F

from tabvote.operators import feed, svm
from tabvote.operators.predictions import member_weights, weighted_vote
from tabvote.plans import feed_jobs
from tabvote.plans.results_jobs import accuracy_rows, parsed_docs
from tabvote.sources import store
from tabvote.streaming import jobs


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_unfinished_version_blocks_nothing(spark, tmp_path):
    base = str(tmp_path / "t")
    store.write_version(spark, base, spark.range(3))
    os.makedirs(f"{base}/v=00000002")
    path = store.write_version(spark, base, spark.range(5))
    assert path.endswith("v=00000003") and store.read_latest(spark, base).count() == 5


def test_unfinished_stream_batch_is_written_again(spark, tmp_path):
    base = str(tmp_path / "b")
    spark.range(9).write.parquet(f"{base}/batch=000000000")
    os.remove(f"{base}/batch=000000000/_SUCCESS")
    for _ in range(2):
        jobs._write_once(spark.range(4), f"{base}/batch=000000000")
    done = jobs._completed(spark, base)
    assert len(done) == 1 and spark.read.parquet(*done).count() == 4


def test_late_lines_of_a_merged_day(spark, sf001, tmp_path):
    lines = spark.read.parquet(f"{sf001}/feed_lines.parquet")
    folder, out = str(tmp_path / "in"), str(tmp_path / "out")
    spark.read.parquet(f"{sf001}/datasets.parquet").write.parquet(f"{folder}/datasets.parquet")
    half = F.pmod(F.xxhash64("line_id"), F.lit(2))
    lines.where(half == 0).write.parquet(f"{folder}/feed_lines.parquet")
    jobs.raw_lines_incremental_merge(spark, folder, out)
    lines.where(half == 1).write.mode("append").parquet(f"{folder}/feed_lines.parquet")
    merged = jobs.raw_lines_incremental_merge(spark, folder, out)
    want = feed_jobs.raw_lines_ingest(spark, folder)
    assert rows(merged.select(*want.columns)) == rows(want)


def test_vote_without_training_rows(spark):
    current = spark.createDataFrame(
        [(1, 7, "svm", "train", 1, 1, 2), (1, 8, "svm", "test", 1, 1, 2), (1, 8, "kmeans", "test", 0, 1, 2),
         (2, 9, "svm", "test", 1, 1, 2)],
        "run_id int, specimen_id int, member string, split string, prediction int, label int, n_classes int")
    vote = weighted_vote(current.where("split = 'test'"), member_weights(current), 2)
    assert rows(vote) == [(1, 8, 1, 1), (2, 9, 1, 0)]


def test_stray_carriage_returns(spark):
    datasets = spark.createDataFrame([("d", 2, ["A"])], "dataset string, n_features int, class_names array<string>")
    lines = spark.createDataFrame([("landing/d/x.csv", t) for t in ("1,2,A\r", "1,2,A\r\r", "1\r,2,A")], "file_path string, line string")
    assert [r.reason for r in feed.parse(lines, datasets).collect()] == [None, "unknown_class", "malformed_number"]


def test_document_validity(spark):
    bodies = ['{"accuracy": {"svm": 0.5}}\n', '{"accuracy": {"svm": "0.5"}}', "", "{'accuracy': {}}", '{"accuracy": {}} tail', '{"accuracy": {"svm"']
    docs = spark.createDataFrame([(k, 1, "f", b) for k, b in enumerate(bodies)], "doc_id long, run_id long, file_path string, body string")
    parsed = parsed_docs(docs)
    assert [r.parsed for r in parsed.orderBy("doc_id").collect()] == [True, True, False, False, False, False]
    assert accuracy_rows(parsed).where("doc_id = 0").first()["accuracy"] == 0.5


def test_svm_is_fitted_alike_alone_and_with_others(spark, monkeypatch):
    rng = np.random.default_rng(0)
    data = [(g, 100 * k + i, [float(x) for x in rng.normal(i % 2 * 2, 1, 2)], i % 2) for k, g in enumerate("ab") for i in range(40)]
    table = spark.createDataFrame(data, "dataset string, specimen_id long, features array<double>, label int")
    fit = lambda t: svm.fit_exact(t, {"a": 2, "b": 2}, rounds=3, max_fit_rows=30)
    sets, together, _ = fit(table)
    assert {g: len(s.ids) for g, s in sets.items()} == {"a": 30, "b": 30}
    monkeypatch.setattr(svm, "WAVE_ROWS", 35)
    assert len(svm.fit_waves(table, 30)) == 2
    for weights in (fit(table)[1], fit(table.where("dataset = 'b'"))[1]):
        assert np.allclose(weights["b"], together["b"])
