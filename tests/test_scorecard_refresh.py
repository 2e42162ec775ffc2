"""Refreshed scorecards: only runs with late rows are written, and a second refresh changes nothing."""

import datetime as dt

from tabvote.plans import scorecard_jobs
from tabvote.sources import store

MADE = dt.datetime(2026, 3, 1)


def test_only_late_runs_are_written(spark, tmp_path):
    """Made-up predictions: run 1 gets a correction late, run 2 nothing, run 3 has no train rows and is late altogether."""
    rows = []

    def predict(run, specimen, split, prediction, hours, label=1):
        rows.append((len(rows), run, specimen, "svm", split, prediction, label, MADE, MADE + dt.timedelta(hours=hours)))

    for run in (1, 2):
        predict(run, 1, "train", 1, 0)
        predict(run, 2, "test", 0, 6)
        predict(run, 3, "test", 1, 0)
    predict(1, 2, "test", 1, 7)
    predict(1, 4, "test", 1, 8)
    predict(3, 1, "test", 1, 9)
    spark.createDataFrame(rows, "pred_id long, run_id long, specimen_id long, member string, split string, prediction int, label int, "
                          "predicted_at timestamp, arrived_at timestamp").write.parquet(str(tmp_path / "predictions.parquet"))
    spark.createDataFrame([(k, "leaf") for k in (1, 2, 3)], "run_id long, dataset string").write.parquet(str(tmp_path / "runs.parquet"))
    spark.createDataFrame([("leaf", 1, ["a", "b"], ["x"])], "dataset string, n_features int, class_names array<string>, "
                          "feature_names array<string>").write.parquet(str(tmp_path / "datasets.parquet"))
    base = str(tmp_path / "out" / "scorecards")

    def refresh():
        return sorted((tuple(r) for r in scorecard_jobs.scorecard_late_refresh(spark, str(tmp_path), str(tmp_path / "out")).collect()))

    def stored():
        return sorted((r.run_id, r.model, r.n_test, r.accuracy) for r in scorecard_jobs.stored_scorecards(spark, base).collect())

    assert refresh() == [(1, "ensemble", 2, 3, 0.5, 1.0), (1, "svm", 2, 3, 0.5, 1.0), (3, "ensemble", 0, 1, None, None), (3, "svm", 0, 1, None, 1.0)]
    assert {r.run_id for r in spark.read.parquet(store.version_path(base, 2)).collect()} == {1, 3}
    once = stored()
    assert [r for r in once if r[0] == 2] == [(2, "ensemble", 2, 0.5), (2, "svm", 2, 0.5)]
    assert refresh() == [(run, model, n, n, accuracy, accuracy) for run, model, n, accuracy in once if run != 2]
    assert stored() == once
