"""Jobs over run logs: long and wide metric tables, CSV export and winners."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabvote.operators.perf_logs import (WIDE_KEYS, metrics_long, metrics_of_lines, metrics_wide,
                                         records)
from tabvote.plans.runs import SCORECARD_SQL, run_scorecard_rows
from tabvote.session import fresh_dir
from tabvote.sources import store
from tabvote.sources.tables import read_table
from tabvote.sources.text_lines import numbered_lines, read_text

WIDE_COLUMNS = ["file_path", "record_no", "classifier"] + [c for c, _ in WIDE_KEYS]
WIDE_SCHEMA = ("file_path string, record_no int, classifier string, accuracy double, "
               "precision double, recall double, f1_score double, training_time double, "
               "prediction_time double, memory_usage double")
# The four winners of the summary: criterion, column, and whether larger wins.
CRITERIA = [
    ("best_accuracy", "accuracy", True),
    ("best_f1", "f1_score", True),
    ("fastest_training", "training_time", False),
    ("least_memory", "memory_usage", False),
]


def _recs(spark, folder, extra=()):
    logs = read_table(spark, folder, "perf_logs")
    keys = ("log_id", "file_path", *extra)
    return logs, keys, records(logs, keys)


def perf_log_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Every numeric metric of every record of every log, one row each."""
    _, keys, recs = _recs(spark, folder)
    return metrics_long(recs, keys).select("file_path", "record_no", "classifier", "metric",
                                           "value")


def wide_metrics(spark: SparkSession, folder: str, extra=()) -> DataFrame:
    """One row per log record with the seven known metrics."""
    _, keys, recs = _recs(spark, folder, extra)
    return metrics_wide(recs, metrics_long(recs, keys), keys)


def winners(wide: DataFrame) -> DataFrame:
    """The four summary winners over non-null, non-NaN values; the first record
    in (file_path, record_no) order wins ties."""
    parts = []
    for name, col, larger in CRITERIA:
        v = F.col(col)
        key = -v if larger else v
        best = (wide.filter(v.isNotNull() & ~F.isnan(v))
                .agg(F.min(F.struct(key.alias("k"), "file_path", "record_no", "classifier",
                                    v.alias("value"))).alias("_m"))
                .filter(F.col("_m").isNotNull())
                .select(F.lit(name).alias("criterion"), "_m.value", "_m.file_path",
                        "_m.record_no", "_m.classifier"))
        parts.append(best)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def summary_lines(best: DataFrame) -> DataFrame:
    """The four-line text summary, one line per criterion."""
    label = (F.when(F.col("criterion") == "best_accuracy",
                    F.format_string("Best Accuracy: %.2f%% (%s)", F.col("value") * 100,
                                    F.col("classifier")))
             .when(F.col("criterion") == "best_f1",
                   F.format_string("Best F1 Score: %.2f (%s)", F.col("value"), F.col("classifier")))
             .when(F.col("criterion") == "fastest_training",
                   F.format_string("Fastest Training: %.3fs (%s)", F.col("value"),
                                   F.col("classifier")))
             .otherwise(F.format_string("Most Memory Efficient: %.1fMB (%s)", F.col("value"),
                                        F.col("classifier"))))
    return best.select(label.alias("value"))


def write_csv(wide: DataFrame, target: str) -> str:
    """Write the wide table as CSV with a header row and no index column, as a
    new complete version of ``target`` (earlier versions stay readable)."""
    spark = wide.sparkSession
    path = store.next_version_path(spark, target)
    wide.select(*WIDE_COLUMNS).write.mode("errorifexists").option("header", True).csv(path)
    return path


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.option("header", True).schema(WIDE_SCHEMA).csv(path)


def perf_log_report(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The wide metrics table; writes it as CSV and writes the best-model
    summary under ``out_dir`` (a fresh folder when not given)."""
    out = out_dir or fresh_dir(spark, "perf_log_report")
    wide = wide_metrics(spark, folder).select(*WIDE_COLUMNS).persist()
    write_csv(wide, f"{out}/metrics_csv")
    summary_lines(winners(wide)).coalesce(1).write.mode("errorifexists").text(f"{out}/summary")
    return wide


def log_file_report(spark: SparkSession, source: str) -> DataFrame:
    """The wide metrics table of one log, stored as one text file or as consecutive parts.

    A record lasts until the next header, wherever the log is cut."""
    return metrics_of_lines(numbered_lines(read_text(spark, source), F.lit("log")))


def best_model_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Highest accuracy, highest F1, lowest training time and lowest memory."""
    return winners(wide_metrics(spark, folder)).select(
        "criterion", "value", "file_path", "record_no", "classifier")


def best_model_per_log(spark: SparkSession, folder: str) -> DataFrame:
    """Per log file, the record with the highest accuracy (first on ties)."""
    wide = wide_metrics(spark, folder)
    acc = F.col("accuracy")
    return (wide.filter(acc.isNotNull() & ~F.isnan(acc))
            .groupBy("file_path")
            .agg(F.min(F.struct((-acc).alias("k"), "record_no", "classifier", acc.alias("a")))
                 .alias("_m"))
            .select("file_path", "_m.record_no", "_m.classifier", F.col("_m.a").alias("accuracy")))


def metrics_csv_sink(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Writes the wide table as CSV and returns the rows read back from it."""
    target = out_dir or fresh_dir(spark, "metrics_csv")
    path = write_csv(wide_metrics(spark, folder), target)
    return read_csv(spark, path)


# DuckDB statements of the log rules.
LOG_LINES_SQL = r"""
ch AS (
  SELECT l.log_id, l.file_path, c.chunk, c.chunk_no
  FROM perf_logs l,
       LATERAL (SELECT unnest(string_split_regex(replace(l.body, chr(10) || 'Classifier:', chr(0) || 'Classifier:'), chr(0))) AS chunk,
                       generate_subscripts(string_split_regex(replace(l.body, chr(10) || 'Classifier:', chr(0) || 'Classifier:'), chr(0)), 1) - 1 AS chunk_no) c),
ln AS (
  SELECT ch.*, starts_with(chunk, 'Classifier:') AS is_header, x.line, x.pos
  FROM ch, LATERAL (SELECT replace(unnest(string_split(chunk, chr(10))), chr(13), '') AS line,
                           generate_subscripts(string_split(chunk, chr(10)), 1) - 1 AS pos) x),
mt AS (
  SELECT *, string_split(line, ': ')[1] AS metric,
         trim(replace(replace(trim(string_split(line, ': ')[2]), 's', ''), 'MB', '')) AS vtext
  FROM ln
  WHERE len(string_split(line, ': ')) = 2 AND NOT starts_with(line, 'Classifier:')),
ok AS (
  SELECT *, CASE WHEN lower(vtext) IN ('nan', '+nan', '-nan') THEN 'NaN'::DOUBLE
                 WHEN lower(vtext) IN ('inf', '+inf', 'infinity', '+infinity') THEN 'Infinity'::DOUBLE
                 WHEN lower(vtext) IN ('-inf', '-infinity') THEN '-Infinity'::DOUBLE
                 ELSE TRY_CAST(vtext AS DOUBLE) END AS value
  FROM mt
  WHERE regexp_full_match(vtext, '[+-]?(([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|(?i:nan|inf|infinity))')),
heads AS (
  SELECT log_id, file_path, chunk_no, trim(string_split(line, ': ')[2]) AS classifier
  FROM ln WHERE is_header AND pos = 0),
pre AS (
  SELECT c.log_id, c.file_path, c.chunk_no,
         EXISTS (SELECT 1 FROM ok WHERE ok.log_id = c.log_id AND ok.chunk_no = c.chunk_no) AS has
  FROM ch c WHERE NOT starts_with(c.chunk, 'Classifier:')),
recs AS (
  SELECT h.log_id, h.file_path, h.chunk_no, h.classifier FROM heads h
  UNION ALL
  SELECT p.log_id, p.file_path, p.chunk_no, NULL FROM pre p WHERE p.has),
off AS (
  SELECT l.log_id, CASE WHEN EXISTS (SELECT 1 FROM pre p WHERE p.log_id = l.log_id AND p.chunk_no = 0 AND NOT p.has)
                   THEN 1 ELSE 0 END AS o
  FROM perf_logs l),
rn AS (
  SELECT r.log_id, r.file_path, (r.chunk_no - off.o)::INT AS record_no, r.chunk_no, r.classifier
  FROM recs r JOIN off USING (log_id)),
last AS (
  SELECT ok.log_id, ok.chunk_no, ok.metric, arg_max(ok.value, ok.pos) AS value
  FROM ok WHERE NOT (ok.is_header AND ok.pos = 0) GROUP BY ALL)
"""

PERF_LOG_SCAN_SQL = "WITH " + LOG_LINES_SQL + """
SELECT rn.file_path, rn.record_no, rn.classifier, last.metric, last.value
FROM last JOIN rn USING (log_id, chunk_no)
"""

PERF_LOG_REPORT_SQL = "WITH " + LOG_LINES_SQL + """,
wide AS (
  SELECT rn.file_path, rn.record_no, rn.classifier,
    max(value) FILTER (WHERE metric = 'Accuracy') AS accuracy,
    max(value) FILTER (WHERE metric = 'Precision') AS precision,
    max(value) FILTER (WHERE metric = 'Recall') AS recall,
    max(value) FILTER (WHERE metric = 'F1 Score') AS f1_score,
    max(value) FILTER (WHERE metric = 'Training Time') AS training_time,
    max(value) FILTER (WHERE metric = 'Prediction Time') AS prediction_time,
    max(value) FILTER (WHERE metric = 'Memory Usage') AS memory_usage
  FROM rn LEFT JOIN last USING (log_id, chunk_no)
  GROUP BY rn.file_path, rn.record_no, rn.classifier)
SELECT * FROM wide
"""

BEST_MODEL_PER_LOG_SQL = "WITH w AS (" + PERF_LOG_REPORT_SQL + """)
SELECT file_path, record_no, classifier, accuracy FROM w
WHERE accuracy IS NOT NULL AND NOT isnan(accuracy)
QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY accuracy DESC, record_no) = 1
"""

BEST_MODEL_SUMMARY_SQL = "WITH w AS (" + PERF_LOG_REPORT_SQL + """),
c AS (
  SELECT 'best_accuracy' AS criterion, accuracy AS value, -accuracy AS k, file_path, record_no, classifier FROM w
  UNION ALL SELECT 'best_f1', f1_score, -f1_score, file_path, record_no, classifier FROM w
  UNION ALL SELECT 'fastest_training', training_time, training_time, file_path, record_no, classifier FROM w
  UNION ALL SELECT 'least_memory', memory_usage, memory_usage, file_path, record_no, classifier FROM w)
SELECT criterion, value, file_path, record_no, classifier FROM c
WHERE value IS NOT NULL AND NOT isnan(value)
QUALIFY row_number() OVER (PARTITION BY criterion ORDER BY k, file_path, record_no) = 1
"""


def model_of_classifier(name: Column) -> Column:
    """Log classifier names to model names: lower-cased, spaces and '-'
    removed, then svm, neuralnetwork, kmeans and ensemble are recognized."""
    key = F.regexp_replace(F.lower(name), "[ -]", "")
    return (F.when(key == "svm", F.lit("svm")).when(key == "neuralnetwork", F.lit("network"))
            .when(key == "kmeans", F.lit("kmeans")).when(key == "ensemble", F.lit("ensemble")))


def logged_timings(spark: SparkSession, folder: str) -> DataFrame:
    """Per run and model, training time and memory of the latest log record
    (latest written_at, then larger record_no)."""
    wide = wide_metrics(spark, folder, extra=("run_id", "written_at"))
    tagged = wide.filter(F.col("run_id").isNotNull()).withColumn(
        "model", model_of_classifier(F.col("classifier")))
    return (tagged.filter(F.col("model").isNotNull())
            .groupBy("run_id", "model")
            .agg(F.max(F.struct("written_at", "record_no", "training_time", "memory_usage"))
                 .alias("_m"))
            .select("run_id", "model", "_m.training_time", "_m.memory_usage"))


def model_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Per run and model: test accuracy and macro precision, recall and F1,
    with the training time and memory logged for that run, when any."""
    cards = run_scorecard_rows(spark, folder)
    return cards.join(logged_timings(spark, folder), ["run_id", "model"], "left").select(
        "run_id", "model", "n_test", "accuracy", "macro_precision", "macro_recall", "macro_f1",
        "training_time", "memory_usage")

MODEL_SCORECARD_SQL = "WITH " + SCORECARD_SQL + "," + LOG_LINES_SQL + """,
lw AS (
  SELECT rn.log_id, rn.record_no, rn.classifier,
    max(value) FILTER (WHERE metric = 'Training Time') AS training_time,
    max(value) FILTER (WHERE metric = 'Memory Usage') AS memory_usage
  FROM rn LEFT JOIN last USING (log_id, chunk_no)
  GROUP BY rn.log_id, rn.record_no, rn.classifier),
tagged AS (
  SELECT l.run_id, l.written_at, lw.record_no, lw.training_time, lw.memory_usage,
    CASE regexp_replace(lower(lw.classifier), '[ -]', '', 'g')
      WHEN 'svm' THEN 'svm' WHEN 'neuralnetwork' THEN 'network'
      WHEN 'kmeans' THEN 'kmeans' WHEN 'ensemble' THEN 'ensemble' END AS model
  FROM lw JOIN perf_logs l USING (log_id)
  WHERE l.run_id IS NOT NULL),
timing AS (
  SELECT run_id, model, training_time, memory_usage FROM tagged WHERE model IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY run_id, model ORDER BY written_at DESC, record_no DESC) = 1)
SELECT card.run_id, card.model, card.n_test, card.accuracy, card.macro_precision, card.macro_recall,
       card.macro_f1, timing.training_time, timing.memory_usage
FROM card LEFT JOIN timing USING (run_id, model)
"""
