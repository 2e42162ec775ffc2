"""Laws the jobs keep on the real tables, and checks on their physical plans."""

import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tabvote.plans import feed_jobs, log_jobs, runs, specimens, svm_jobs


def test_weights_sum_to_one(spark, sf001):
    total = defaultdict(float)
    for r in runs.ensemble_weights(spark, sf001).collect():
        total[r["run_id"]] += r["weight"]
    assert total and all(v == pytest.approx(1.0) for v in total.values())


def test_confusion_cells_count_the_scored_rows(spark, sf001):
    cells = defaultdict(int)
    for r in runs.confusion_matrix(spark, sf001).collect():
        cells[(r["run_id"], r["member"])] += r["n"]
    acc = {(r["run_id"], r["member"]): r["n"] for r in runs.accuracy(spark, sf001).collect()}
    assert cells and all(cells[k] <= acc[k] for k in cells)


def test_kernel_is_symmetric_with_unit_diagonal(spark, sf001):
    k = {(r["i"], r["j"]): r["k"] for r in svm_jobs.rbf_kernel(spark, sf001)
         .filter(F.col("dataset") == "petal_survey").collect()}
    assert k and all(v == pytest.approx(k[(j, i)], abs=1e-15) for (i, j), v in k.items())
    assert all(v == 1.0 for (i, j), v in k.items() if i == j)
    assert all(0 < v <= 1 for v in k.values())


def test_split_is_exact_disjoint_and_complete(spark, sf001):
    rows = specimens.train_test_split(spark, sf001).collect()
    ids = [r["specimen_id"] for r in rows]
    assert len(ids) == len(set(ids))
    by = defaultdict(lambda: [0, 0])
    for r in rows:
        by[r["dataset"]][r["split"] == "train"] += 1
    for test, train in by.values():
        assert train == math.floor((train + test) * 8 / 10)


def test_standardized_features_have_zero_mean_unit_std(spark, sf001):
    stats = (specimens.standardize(spark, sf001)
             .select("dataset", F.posexplode("features").alias("j", "x"))
             .groupBy("dataset", "j").agg(F.avg("x").alias("m"), F.stddev_pop("x").alias("s"))
             .collect())
    assert all(abs(r["m"]) < 1e-9 for r in stats)
    assert all(abs(r["s"] - 1) < 1e-9 or abs(r["s"]) < 1e-12 for r in stats)


PLANNED = [specimens.standardize, specimens.shuffle_rows, specimens.train_test_split,
           specimens.feature_mean_std, runs.weighted_vote_query, runs.confusion_matrix,
           feed_jobs.label_encode, feed_jobs.feed_file_summary, log_jobs.perf_log_scan,
           svm_jobs.rbf_kernel_cross]


@pytest.mark.parametrize("job", PLANNED, ids=[j.__name__ for j in PLANNED])
def test_plans_spread_data_rows(spark, sf01, job):
    """No exchange to a single partition (an unpartitioned window or sort over
    data rows) and no row-at-a-time Python function."""
    plan = job(spark, sf01)._jdf.queryExecution().executedPlan().toString()
    assert "SinglePartition" not in plan
    assert "BatchEvalPython" not in plan


def test_scan_reads_only_needed_columns(spark, sf01):
    plan = feed_jobs.ingest_rejects(spark, sf01)._jdf.queryExecution().executedPlan().toString()
    assert "FileScan parquet" in plan
    scans = [line for line in plan.splitlines() if "feed_lines" in line and "ReadSchema" in line]
    assert scans and all("line_id" in s and "loaded_at" not in s for s in scans)
