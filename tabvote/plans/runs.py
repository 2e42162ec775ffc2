"""Jobs over recorded training runs and their delivered member predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabvote.operators.metrics import accuracy as accuracy_by
from tabvote.operators.metrics import class_metrics, confusion_matrix as dense_confusion, scorecard
from tabvote.operators.predictions import (current_predictions, member_weights, weighted_vote,
                                           with_class_count)
from tabvote.session import fresh_dir
from tabvote.sources import store
from tabvote.sources.tables import dataset_dictionary, dictionary_bounds, read_table

def is_finished():
    """A run is finished when its status, trimmed and in any case, says so."""
    return F.lower(F.trim(F.col("status"))) == "finished"


def _current(spark, folder, cluster_by_specimen=False, preds=None):
    preds = read_table(spark, folder, "predictions") if preds is None else preds
    return current_predictions(preds, cluster_by_specimen)


def _current_with_c(spark, folder, cluster_by_specimen=False, preds=None):
    datasets = dataset_dictionary(spark, folder)
    runs = read_table(spark, folder, "runs")
    cur = with_class_count(_current(spark, folder, cluster_by_specimen, preds), runs, datasets)
    return cur, datasets


CURRENT_PREDICTIONS_SQL = """
current AS (
  SELECT * FROM predictions
  QUALIFY row_number() OVER (PARTITION BY run_id, specimen_id, member
                             ORDER BY arrived_at DESC, pred_id DESC) = 1),
rc AS (
  SELECT r.run_id, r.dataset, len(d.class_names) AS n_classes
  FROM runs r JOIN datasets d USING (dataset)),
cur AS (SELECT c.*, rc.dataset, rc.n_classes FROM current c JOIN rc USING (run_id))
"""


def prediction_dedup_current(spark: SparkSession, folder: str,
                             out_dir: str | None = None) -> DataFrame:
    """Current row per (run, specimen, member), merged into a current-predictions table."""
    cur = _current(spark, folder)
    base = out_dir or fresh_dir(spark, "current_predictions")
    merged = store.merge_latest(spark, base, cur, ["run_id", "specimen_id", "member"], ["arrived_at", "pred_id"])
    return merged.select("run_id", "specimen_id", "member", "pred_id", "split", "prediction",
                         "label", "predicted_at", "arrived_at")


PREDICTION_DEDUP_CURRENT_SQL = "WITH " + CURRENT_PREDICTIONS_SQL + """
SELECT run_id, specimen_id, member, pred_id, split, prediction, label, predicted_at, arrived_at
FROM current
"""


def accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Share of correct current test predictions per run and member."""
    cur = _current(spark, folder).filter(F.col("split") == "test")
    return accuracy_by(cur, ["run_id", "member"]).select(
        "run_id", "member", "n", "n_correct", "accuracy")


ACCURACY_SQL = "WITH " + CURRENT_PREDICTIONS_SQL + """
SELECT run_id, member, count(*)::BIGINT AS n,
       count_if(coalesce(prediction = label, false))::BIGINT AS n_correct,
       count_if(coalesce(prediction = label, false)) / count(*) AS accuracy
FROM current WHERE split = 'test' GROUP BY run_id, member
"""


def accuracy_by_dataset_member(spark: SparkSession, folder: str) -> DataFrame:
    """Pooled test accuracy per dataset and member over finished runs."""
    runs = read_table(spark, folder, "runs").filter(is_finished()).select("run_id", "dataset")
    cur = _current(spark, folder).filter(F.col("split") == "test").join(runs, "run_id")
    return (cur.groupBy("dataset", "member")
            .agg(F.countDistinct("run_id").alias("n_runs"), F.count(F.lit(1)).alias("n"),
                 F.count_if(F.coalesce(F.col("prediction") == F.col("label"), F.lit(False)))
                 .alias("n_correct"))
            .withColumn("accuracy", F.col("n_correct") / F.col("n")))


ACCURACY_BY_DATASET_MEMBER_SQL = "WITH " + CURRENT_PREDICTIONS_SQL + """
SELECT r.dataset, c.member, count(DISTINCT c.run_id)::BIGINT AS n_runs, count(*)::BIGINT AS n,
       count_if(coalesce(c.prediction = c.label, false))::BIGINT AS n_correct,
       count_if(coalesce(c.prediction = c.label, false)) / count(*) AS accuracy
FROM current c JOIN runs r USING (run_id)
WHERE lower(trim(r.status)) = 'finished' AND c.split = 'test'
GROUP BY r.dataset, c.member
"""


def late_predictions_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per run: rows, rows arriving more than 6 hours late, and the largest delay."""
    preds = read_table(spark, folder, "predictions")
    delay_us = (F.unix_micros(F.col("arrived_at").cast("timestamp"))
                - F.unix_micros(F.col("predicted_at").cast("timestamp")))
    return (preds.groupBy("run_id")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count_if(delay_us > F.lit(6 * 3600 * 1_000_000)).alias("n_late"),
                 (F.max(delay_us) / F.lit(3600.0 * 1e6)).alias("max_delay_hours")))


LATE_PREDICTIONS_REPORT_SQL = """
SELECT run_id, count(*)::BIGINT AS n_rows,
       count_if(arrived_at > predicted_at + INTERVAL 6 HOUR)::BIGINT AS n_late,
       max(epoch_us(arrived_at) - epoch_us(predicted_at)) / 3600e6 AS max_delay_hours
FROM predictions GROUP BY run_id
"""


def confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Dense C x C confusion counts per run and member over current test rows."""
    cur, _ = _current_with_c(spark, folder)
    test = cur.filter(F.col("split") == "test")
    return dense_confusion(test, ["run_id", "member"])


CONFUSION_GRID_SQL = CURRENT_PREDICTIONS_SQL + """,
t AS (SELECT * FROM cur WHERE split = 'test'),
g AS (SELECT DISTINCT run_id, member, n_classes FROM t),
grid AS (
  SELECT g.run_id, g.member, a.l AS label, b.p AS prediction
  FROM g, LATERAL (SELECT unnest(range(g.n_classes)) AS l) a,
          LATERAL (SELECT unnest(range(g.n_classes)) AS p) b),
cm AS (
  SELECT grid.run_id, grid.member, grid.label::INT AS label, grid.prediction::INT AS prediction,
         count(t.run_id)::BIGINT AS n
  FROM grid LEFT JOIN t ON t.run_id = grid.run_id AND t.member = grid.member
       AND t.label = grid.label AND t.prediction = grid.prediction
  GROUP BY ALL),
pc AS (
  SELECT d.run_id, d.member, d.label AS class,
         CASE WHEN cs.s > 0 THEN d.n / cs.s ELSE 0.0 END AS precision,
         CASE WHEN rs.s > 0 THEN d.n / rs.s ELSE 0.0 END AS recall
  FROM cm d
  JOIN (SELECT run_id, member, prediction, sum(n) AS s FROM cm GROUP BY ALL) cs
    ON cs.run_id = d.run_id AND cs.member = d.member AND cs.prediction = d.label
  JOIN (SELECT run_id, member, label, sum(n) AS s FROM cm GROUP BY ALL) rs
    ON rs.run_id = d.run_id AND rs.member = d.member AND rs.label = d.label
  WHERE d.label = d.prediction)
"""

CONFUSION_MATRIX_SQL = "WITH " + CONFUSION_GRID_SQL + """
SELECT * FROM cm
"""


def _class_metrics(spark, folder):
    cur, _ = _current_with_c(spark, folder)
    test = cur.filter(F.col("split") == "test")
    return class_metrics(dense_confusion(test, ["run_id", "member"]), ["run_id", "member"])


def class_precision(spark: SparkSession, folder: str) -> DataFrame:
    """Per run, member and class: diagonal over column sum (0 if never predicted)."""
    return _class_metrics(spark, folder).select("run_id", "member", "class", "precision")


CLASS_PRECISION_SQL = "WITH " + CONFUSION_GRID_SQL + """
SELECT run_id, member, class, precision FROM pc
"""


def class_recall(spark: SparkSession, folder: str) -> DataFrame:
    """Per run, member and class: diagonal over row sum (0 if the class has no rows)."""
    return _class_metrics(spark, folder).select("run_id", "member", "class", "recall")


CLASS_RECALL_SQL = "WITH " + CONFUSION_GRID_SQL + """
SELECT run_id, member, class, recall FROM pc
"""


def class_f1(spark: SparkSession, folder: str) -> DataFrame:
    """Per run, member and class: F1 from class precision and recall."""
    return _class_metrics(spark, folder).select("run_id", "member", "class", "f1")


CLASS_F1_SQL = "WITH " + CONFUSION_GRID_SQL + """
SELECT run_id, member, class,
       CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall)
            ELSE 0.0 END AS f1
FROM pc
"""


def ensemble_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Per run and member: train accuracy and its share of the run's accuracies."""
    cur, _ = _current_with_c(spark, folder)
    return member_weights(cur).select("run_id", "member", "n_train", "accuracy", "weight")


MEMBER_WEIGHTS_SQL = CURRENT_PREDICTIONS_SQL + """,
tr AS (
  SELECT run_id, member, count(*) AS n_train,
         count_if(coalesce(prediction = label, false) AND prediction >= 0
                  AND prediction < n_classes) AS correct
  FROM cur WHERE split = 'train' GROUP BY run_id, member),
acc AS (SELECT *, correct / n_train AS accuracy FROM tr),
w AS (
  SELECT *, CASE WHEN sum(accuracy) OVER (PARTITION BY run_id) > 0
                 THEN accuracy / sum(accuracy) OVER (PARTITION BY run_id)
                 ELSE 1.0 / count(*) OVER (PARTITION BY run_id) END AS weight
  FROM acc)
"""

ENSEMBLE_WEIGHTS_SQL = "WITH " + MEMBER_WEIGHTS_SQL + """
SELECT run_id, member, n_train::BIGINT AS n_train, accuracy, weight FROM w
"""


def _votes(spark, folder, preds=None):
    cur, datasets = _current_with_c(spark, folder, cluster_by_specimen=True, preds=preds)
    _, max_classes = dictionary_bounds(datasets)
    weights = member_weights(cur)
    test = cur.filter(F.col("split") == "test")
    return cur, test, weights, weighted_vote(test, weights, max_classes)


def weighted_vote_query(spark: SparkSession, folder: str) -> DataFrame:
    """Per run and test specimen: the accuracy-weighted hard vote of its members."""
    _, _, _, vote = _votes(spark, folder)
    return vote.select("run_id", "specimen_id", "label", "prediction")


VOTE_SQL = MEMBER_WEIGHTS_SQL + """,
wn AS (
  SELECT run_id, member,
    CASE WHEN sum(correct) OVER (PARTITION BY run_id) = 0 THEN 1::HUGEINT
         ELSE correct::HUGEINT * (exp(sum(ln(n_train)) OVER (PARTITION BY run_id)) / n_train)::HUGEINT
    END AS num
  FROM w),
t AS (SELECT * FROM cur WHERE split = 'test'),
sc AS (
  SELECT t.run_id, t.specimen_id, t.prediction AS class, sum(wn.num) AS score
  FROM t JOIN wn USING (run_id, member)
  WHERE t.prediction IS NOT NULL AND t.prediction >= 0 AND t.prediction < t.n_classes AND wn.num > 0
  GROUP BY ALL),
best AS (
  SELECT run_id, specimen_id, class FROM sc
  QUALIFY row_number() OVER (PARTITION BY run_id, specimen_id ORDER BY score DESC, class) = 1),
specs AS (
  SELECT t.run_id, t.specimen_id, max(t.label) AS label
  FROM t GROUP BY ALL),
vote AS (
  SELECT specs.run_id, specs.specimen_id, specs.label, coalesce(best.class, 0)::INT AS prediction
  FROM specs LEFT JOIN best USING (run_id, specimen_id))
"""

# Weights compared as exact fractions: the score of a class is the sum of
# correct_m / n_train_m over members voting for it, scaled by the product of
# all n_train so that it is an integer.
WEIGHTED_VOTE_SQL = "WITH " + VOTE_SQL + """
SELECT run_id, specimen_id, label, prediction FROM vote
"""

SCORECARD_SQL = VOTE_SQL + """,
scored AS (
  SELECT run_id, member AS model, label, prediction, n_classes FROM t
  UNION ALL
  SELECT v.run_id, 'ensemble', v.label, v.prediction, rc.n_classes FROM vote v JOIN rc USING (run_id)),
card_acc AS (
  SELECT run_id, model, count(*)::BIGINT AS n_test,
         count_if(coalesce(prediction = label, false) AND prediction >= 0 AND prediction < n_classes)
           / count(*) AS accuracy
  FROM scored GROUP BY ALL),
classes AS (
  SELECT DISTINCT run_id, model, n_classes, unnest(range(n_classes)) AS c FROM scored),
per AS (
  SELECT k.run_id, k.model, k.c,
         count_if(s.label = k.c AND s.prediction = k.c) AS tp,
         count_if(s.prediction = k.c AND s.label >= 0 AND s.label < k.n_classes) AS cols,
         count_if(s.label = k.c AND s.prediction >= 0 AND s.prediction < k.n_classes) AS rows
  FROM classes k JOIN scored s ON s.run_id = k.run_id AND s.model = k.model
  GROUP BY ALL),
pr AS (
  SELECT *, CASE WHEN cols > 0 THEN tp / cols ELSE 0.0 END AS p,
            CASE WHEN rows > 0 THEN tp / rows ELSE 0.0 END AS r FROM per),
macro AS (
  SELECT run_id, model, avg(p) AS macro_precision, avg(r) AS macro_recall,
         avg(CASE WHEN p + r > 0 THEN 2 * p * r / (p + r) ELSE 0.0 END) AS macro_f1
  FROM pr GROUP BY ALL),
card AS (SELECT * FROM card_acc JOIN macro USING (run_id, model))
"""

RUN_SCORECARD_REPORT_SQL = "WITH " + SCORECARD_SQL + """
SELECT run_id, model, n_test, accuracy, macro_precision, macro_recall, macro_f1 FROM card
"""

LATEST_RUN_SCORECARD_SQL = "WITH " + SCORECARD_SQL + """,
fin AS (
  SELECT r.run_id, r.dataset, r.started_at FROM runs r
  WHERE lower(trim(r.status)) = 'finished' AND r.run_id IN (SELECT run_id FROM card)
  QUALIFY row_number() OVER (PARTITION BY r.dataset ORDER BY r.started_at DESC, r.run_id DESC) = 1)
SELECT fin.dataset, fin.run_id, fin.started_at, card.model, card.n_test, card.accuracy, card.macro_f1
FROM fin JOIN card USING (run_id)
"""


def run_scorecard_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Per run and model (members and 'ensemble'): n_test, accuracy and macro metrics."""
    _, test, _, vote = _votes(spark, folder)
    return _cards(test, vote)


def voted_scorecard_rows(spark: SparkSession, folder: str, preds: DataFrame) -> DataFrame:
    """Scorecards of the given predictions; where no member has train rows, hence a
    vote, the ensemble has test rows but no metrics."""
    _, test, weights, vote = _votes(spark, folder, preds)
    voting = weights.select("run_id").distinct().withColumn("_votes", F.lit(True))
    scored = (F.col("model") != "ensemble") | F.col("_votes").isNotNull()
    return _cards(test, vote).join(voting, "run_id", "left").select(
        "run_id", "model", "n_test",
        *[F.when(scored, F.col(c)).alias(c) for c in ("accuracy", "macro_precision", "macro_recall", "macro_f1")])


def _cards(test: DataFrame, vote: DataFrame) -> DataFrame:
    members = test.select("run_id", F.col("member").alias("model"), "label", "prediction",
                          "n_classes")
    c_of_run = test.select("run_id", "n_classes").distinct()
    ens = (vote.join(c_of_run, "run_id")
           .select("run_id", F.lit("ensemble").alias("model"), "label", "prediction",
                   "n_classes"))
    return scorecard(members.unionByName(ens), ["run_id", "model"]).select(
        "run_id", "model", F.col("n_test").cast("bigint").alias("n_test"), "accuracy",
        "macro_precision", "macro_recall", "macro_f1")


def run_scorecard_report(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Scorecards upserted into a table keyed by run, replacing a rerun's rows."""
    rows = run_scorecard_rows(spark, folder)
    base = out_dir or fresh_dir(spark, "run_scorecards")
    return store.upsert(spark, base, rows, ["run_id"])


def latest_run_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Per dataset, the scorecard of its most recently started finished run."""
    runs = read_table(spark, folder, "runs").filter(is_finished()).select("run_id", "dataset",
                                                                      "started_at")
    cards = run_scorecard_rows(spark, folder)
    scored = runs.join(cards.select("run_id").distinct(), "run_id")
    latest = scored.groupBy("dataset").agg(
        F.max(F.struct("started_at", "run_id")).alias("_m")).select(
        "dataset", F.col("_m.run_id").alias("run_id"), F.col("_m.started_at").alias("started_at"))
    return latest.join(cards, "run_id").select(
        "dataset", "run_id", "started_at", "model", "n_test", "accuracy", "macro_f1")


def run_params_resolved(spark: SparkSession, folder: str) -> DataFrame:
    """Each run's parameters with documented defaults filled in, status normalized."""
    runs = read_table(spark, folder, "runs")
    ds = dataset_dictionary(spark, folder).select("dataset", "n_classes")
    return runs.join(ds, "dataset", "left").select(
        "run_id", "dataset", F.lower(F.trim("status")).alias("status"),
        F.coalesce("seed", F.lit(42)).cast("bigint").alias("seed"),
        F.coalesce("train_ratio", F.lit(0.8)).cast("double").alias("train_ratio"),
        F.coalesce("k", "n_classes").cast("int").alias("k"),
        F.coalesce("noise_std", F.lit(0.1)).cast("double").alias("noise_std"),
        F.col("cost").cast("double"), F.col("gamma").cast("double"),
        F.col("hidden").cast("int"), F.col("epochs").cast("int"),
        F.col("learning_rate").cast("double"), F.col("max_iter").cast("int"),
        F.col("tolerance").cast("double"))


RUN_PARAMS_RESOLVED_SQL = """
SELECT r.run_id, r.dataset, lower(trim(r.status)) AS status,
       coalesce(r.seed, 42)::BIGINT AS seed, coalesce(r.train_ratio, 0.8)::DOUBLE AS train_ratio,
       coalesce(r.k, len(d.class_names))::INT AS k, coalesce(r.noise_std, 0.1)::DOUBLE AS noise_std,
       r.cost, r.gamma, r.hidden, r.epochs, r.learning_rate, r.max_iter, r.tolerance
FROM runs r LEFT JOIN datasets d USING (dataset)
"""

