"""Retraining from the feed on made-up lines: which lines each fit knows, the comparison and the record."""

import datetime as dt

import numpy as np

from tabvote.plans import retrain_jobs
from tabvote.sources import store


def day(month, number=1):
    return dt.datetime(2026, month, number)


def write_feed(spark, folder, rows):
    spark.createDataFrame(rows, "line_id long, file_path string, line_no long, line string, loaded_at timestamp").write.parquet(
        f"{folder}/feed_lines.parquet")
    names = [(name, 2, ["a", "b"], ["x", "y"]) for name in ("old_ones", "fresh", "no_later")]
    spark.createDataFrame(names, "dataset string, n_features int, class_names array<string>, feature_names array<string>").write.parquet(
        f"{folder}/datasets.parquet")


def test_lines_known_at_each_time(spark):
    rows = [(1, "f", 1, "first", day(4)), (2, "f", 1, "again", day(5, 9)), (3, "f", 1, "last", day(6, 9)),
            (4, "f", 2, "may", day(5)), (5, "f", 3, "june", day(6)), (6, "f", 3, "june again", day(6))]
    feed = spark.createDataFrame(rows, "line_id long, file_path string, line_no long, line string, loaded_at timestamp")
    got = retrain_jobs.lines_known_at(feed, retrain_jobs.OLD_CUTOFF, retrain_jobs.NEW_CUTOFF).collect()
    assert sorted((r.part, r.line_no, r.line) for r in got) == [
        ("later", 3, "june again"), ("new", 1, "again"), ("new", 2, "may"), ("old", 1, "first")]


def test_better_ensemble_is_promoted_and_a_rerun_changes_nothing(spark, tmp_path):
    """The old lines of one dataset carry swapped classes, so only the new ensemble can be right."""
    rng, rows = np.random.default_rng(3), []

    def add(dataset, count, when, swapped=False):
        for _ in range(count):
            label = int(rng.integers(0, 2))
            x, y = rng.normal(size=2) * 0.3 + (3 if label else -3)
            n = len(rows)
            rows.append((n, f"landing/{dataset}/a.csv", n, f"{x},{y},{'ab'[label ^ swapped]}", when))

    add("old_ones", 20, day(4), swapped=True)
    add("old_ones", 100, day(5, 5))
    add("old_ones", 30, day(6, 5))
    add("fresh", 30, day(5, 5))
    add("fresh", 10, day(6, 5))
    add("no_later", 20, day(4))
    rows.append((len(rows), "landing/fresh/a.csv", len(rows), "1,?,a", day(4)))
    write_feed(spark, tmp_path, rows)
    runs = []
    for _ in range(2):
        got = retrain_jobs.feed_retrain_promote(spark, str(tmp_path), str(tmp_path / "out")).collect()
        current = store.read_latest(spark, str(tmp_path / "out" / "current_models")).collect()
        runs.append((sorted(got), sorted((r.dataset, r.cutoff) for r in current)))
    assert runs[0] == runs[1]
    fresh, old_ones = runs[0][0]
    assert tuple(fresh) == ("fresh", 0, 30, 10, None, 1.0, True)
    assert tuple(old_ones) == ("old_ones", 20, 120, 30, 0.0, 1.0, True)
    assert runs[0][1] == [("fresh", retrain_jobs.NEW_CUTOFF), ("old_ones", retrain_jobs.NEW_CUTOFF)]
    folders = [p for p in (tmp_path / "out" / "models").iterdir()]
    assert len(folders) == 2 and all(len(store.list_versions(spark, str(f))) == 1 for f in folders)
