"""Stored run scorecards, kept up to date when predictions arrive late.

The table has one row per run with the list of its models' cards.  A refresh adds a
version that holds the runs concerned and nothing else.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabvote.plans.runs import SCORECARD_SQL, voted_scorecard_rows
from tabvote.session import fresh_dir
from tabvote.sources import store
from tabvote.sources.tables import read_table

CARD = ["model", "n_test", "accuracy", "macro_precision", "macro_recall", "macro_f1"]


def is_late() -> Column:
    """Arrived more than 6 hours after the prediction was made."""
    return F.coalesce(F.col("arrived_at") > F.col("predicted_at") + F.expr("INTERVAL 6 HOURS"), F.lit(False))


def cards_by_run(cards: DataFrame) -> DataFrame:
    return cards.groupBy("run_id").agg(F.array_sort(F.collect_list(F.struct(*CARD))).alias("cards"))


def stored_scorecards(spark: SparkSession, base: str) -> DataFrame:
    """The current scorecards of the table at ``base``, one row per run and model."""
    return store.newest_rows(spark, base, ["run_id"]).select("run_id", F.inline("cards"))


def refresh_scorecards(spark: SparkSession, folder: str, base: str, runs: DataFrame) -> DataFrame:
    """Scores ``runs`` (distinct run_id) again from all predictions and stores their cards.

    Returns n_test and accuracy of each of their models before and after.  A run that
    has no test rows any more keeps an empty list.
    """
    before = stored_scorecards(spark, base).join(runs, "run_id", "left_semi")
    rows = read_table(spark, folder, "predictions").join(runs, "run_id", "left_semi")
    cards = cards_by_run(voted_scorecard_rows(spark, folder, rows))
    fresh = runs.join(cards, "run_id", "left").withColumn("cards", F.coalesce("cards", F.array().cast(cards.schema["cards"].dataType)))
    path = store.write_version(spark, base, fresh)
    after = spark.read.parquet(path).select("run_id", F.inline("cards"))
    return before.select("run_id", "model", F.col("n_test").alias("old_n_test"), F.col("accuracy").alias("old_accuracy")).join(
        after.select("run_id", "model", F.col("n_test").alias("new_n_test"), F.col("accuracy").alias("new_accuracy")),
        ["run_id", "model"], "full")


def scorecard_late_refresh(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """What late predictions change in the stored scorecards, per run they belong to and model.

    The scorecards of all predictions in time are stored under ``out_dir`` (a fresh
    folder when not given) unless it has some; then the runs with late rows are refreshed.
    """
    base = f"{out_dir or fresh_dir(spark, 'scorecard_late_refresh')}/scorecards"
    predictions = read_table(spark, folder, "predictions")
    if not store.list_versions(spark, base):
        store.write_version(spark, base, cards_by_run(voted_scorecard_rows(spark, folder, predictions.filter(~is_late()))))
    late_runs = predictions.filter(is_late() & F.col("run_id").isNotNull()).select("run_id").distinct()
    return refresh_scorecards(spark, folder, base, late_runs).select(
        "run_id", "model", F.coalesce("old_n_test", F.lit(0)).alias("old_n_test"),
        F.coalesce("new_n_test", F.lit(0)).alias("new_n_test"), "old_accuracy", "new_accuracy")


_CARDS_SQL = """(
  WITH """ + SCORECARD_SQL + """
  SELECT run_id, model, n_test, CASE WHEN model <> 'ensemble' OR run_id IN (SELECT run_id FROM w) THEN accuracy END AS accuracy
  FROM card)"""

SCORECARD_LATE_REFRESH_SQL = """
WITH in_time AS (
  SELECT * FROM predictions WHERE NOT coalesce(arrived_at > predicted_at + INTERVAL 6 HOUR, false)),
before AS """ + _CARDS_SQL.replace("FROM predictions", "FROM in_time") + """,
after AS """ + _CARDS_SQL + """
SELECT run_id, model, coalesce(b.n_test, 0)::BIGINT AS old_n_test, coalesce(a.n_test, 0)::BIGINT AS new_n_test,
       b.accuracy AS old_accuracy, a.accuracy AS new_accuracy
FROM before b FULL JOIN after a USING (run_id, model)
WHERE run_id IN (SELECT run_id FROM predictions WHERE arrived_at > predicted_at + INTERVAL 6 HOUR)
"""
