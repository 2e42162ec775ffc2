"""Streams resumed from their checkpoint give the batch result, with nothing
lost or repeated."""

import os

from pyspark.sql import functions as F

from oracle import compare
from tabvote.plans import feed_jobs
from tabvote.streaming import jobs as streaming


def _landing(spark, src, dst, upto):
    """Copy the dictionary and the feed lines loaded before ``upto`` months
    into ``dst``; the feed lines become a folder of files, one per month."""
    spark.read.parquet(f"{src}/datasets.parquet").write.mode("errorifexists").parquet(
        f"{dst}/datasets.parquet")
    lines = spark.read.parquet(f"{src}/feed_lines.parquet")
    month = F.month(F.col("loaded_at").cast("timestamp"))
    for m in upto:
        part = lines.filter(month == m) if m < 7 else lines.filter(month >= m)
        part.coalesce(1).write.mode("append").parquet(f"{dst}/feed_lines.parquet")


def test_stream_ingest_resumes_without_loss_or_repeats(spark, sf001, tmp_path):
    land = str(tmp_path / "land")
    out = str(tmp_path / "out")
    _landing(spark, sf001, land, [1, 2, 3])
    first = streaming.raw_lines_stream_ingest(spark, land, out, max_files_per_trigger=1)
    assert first.count() > 0
    # More files land; the same checkpoint picks up only the new ones.
    lines = spark.read.parquet(f"{sf001}/feed_lines.parquet")
    month = F.month(F.col("loaded_at").cast("timestamp"))
    for m in (4, 5, 6, 7):
        part = lines.filter(month == m) if m < 7 else lines.filter(month >= m)
        part.coalesce(1).write.mode("append").parquet(f"{land}/feed_lines.parquet")
    second = streaming.raw_lines_stream_ingest(spark, land, out, max_files_per_trigger=2)
    compare(second, feed_jobs.RAW_LINES_INGEST_SQL, sf001)
    again = streaming.raw_lines_stream_ingest(spark, land, out)
    compare(again, feed_jobs.RAW_LINES_INGEST_SQL, sf001)


def test_day_merge_resumes_and_reruns_change_nothing(spark, sf001, tmp_path):
    out = str(tmp_path / "merge")
    full = streaming.raw_lines_incremental_merge(spark, sf001, out)
    compare(full, feed_jobs.RAW_LINES_INGEST_SQL, sf001)
    batches = sorted(os.listdir(os.path.join(out, "batches")))
    days = [d for d in os.listdir(os.path.join(out, "batches", batches[0])) if d.startswith("day=")]
    assert batches == ["b=000001"] and len(days) > 1
    rerun = streaming.raw_lines_incremental_merge(spark, sf001, out)
    compare(rerun, feed_jobs.RAW_LINES_INGEST_SQL, sf001)
    # Every day was applied already: the rerun adds no batch.
    assert sorted(os.listdir(os.path.join(out, "batches"))) == batches
