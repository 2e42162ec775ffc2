"""Parsing run logs of ``Key: value`` lines into metric tables.

A log is split at every line beginning ``Classifier:``, so each element of the
split is one record: the text before the first header (metrics with no
classifier), then one element per header.  Record numbers are the element
positions, found inside the row by ``posexplode`` with no window or shuffle
over a whole log; only the "last value of a repeated key wins" step
aggregates, keyed by (log, record, key).

Rules: lines are split at LF and CR is removed.  The header's name is the
text between its first and any second ``': '``, trimmed.  Any other line with
``': '`` exactly once is ``key: value``; the value is trimmed, every ``s`` and
``MB`` is removed, and it must then be a decimal number (NaN and Infinity in
any case are accepted) or the line is dropped.  The text before the first
header is a record only when it holds at least one such metric.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabvote.session import fresh_dir

HEADER = "Classifier:"
# The wide table's columns and the log keys they come from (case-sensitive).
WIDE_KEYS = [
    ("accuracy", "Accuracy"),
    ("precision", "Precision"),
    ("recall", "Recall"),
    ("f1_score", "F1 Score"),
    ("training_time", "Training Time"),
    ("prediction_time", "Prediction Time"),
    ("memory_usage", "Memory Usage"),
]
NUMBER_PATTERN = r"^[+-]?(([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|(?i:nan|inf|infinity))$"


def _clean(line: Column) -> Column:
    return F.regexp_replace(line, "\r", "")


def _value_text(line: Column) -> Column:
    after = F.get(F.split(line, ": "), 1)
    return F.trim(F.replace(F.replace(F.trim(after), F.lit("s"), F.lit("")),
                            F.lit("MB"), F.lit("")))


def _is_metric(line: Column) -> Column:
    """A ``key: value`` line (': ' exactly once) with a numeric value."""
    once = F.size(F.split(line, ": ")) == 2
    return once & _value_text(line).rlike(NUMBER_PATTERN) & ~line.startswith(HEADER)


def _number(text: Column) -> Column:
    low = F.lower(text)
    return (F.when(low.rlike(r"^[+-]?nan$"), F.lit(float("nan")))
            .when(low.rlike(r"^\+?inf(inity)?$"), F.lit(float("inf")))
            .when(low.rlike(r"^-inf(inity)?$"), F.lit(float("-inf")))
            .otherwise(text.cast("double")))


def records(logs: DataFrame, keys=("log_id", "file_path")) -> DataFrame:
    """One row per record: keys, record_no, classifier and its lines."""
    chunks = F.split(F.col("body"), r"\n(?=Classifier:)")
    first = F.get(F.col("_chunks"), 0)
    # The text before the first header is a record only with a metric in it;
    # when it is not one, the header records are numbered from 0.
    lead_dropped = (~first.startswith(HEADER)
                    & ~F.exists(F.transform(F.split(first, "\n"), _clean), _is_metric))
    exploded = (logs.select(*keys, chunks.alias("_chunks"))
                .select(*keys, F.when(lead_dropped, 1).otherwise(0).alias("_offset"),
                        F.posexplode("_chunks").alias("chunk_no", "chunk")))
    with_lines = (exploded.withColumn("lines", F.transform(F.split(F.col("chunk"), "\n"), _clean))
                  .withColumn("is_header", F.col("chunk").startswith(HEADER)))
    name = F.trim(F.get(F.split(F.get(F.col("lines"), 0), ": "), 1))
    kept = with_lines.filter(F.col("is_header") | F.exists("lines", _is_metric))
    return kept.select(*keys, (F.col("chunk_no") - F.col("_offset")).cast("int").alias("record_no"),
                       F.when(F.col("is_header"), name).alias("classifier"), "lines", "is_header")


def metrics_long(recs: DataFrame, keys=("log_id", "file_path")) -> DataFrame:
    """One row per record and metric key with its numeric value (last wins)."""
    lines = recs.select(*keys, "record_no", "classifier", "is_header",
                        F.posexplode("lines").alias("pos", "line"))
    metric = lines.filter(~(F.col("is_header") & (F.col("pos") == 0)) & _is_metric(F.col("line")))
    parsed = metric.select(*keys, "record_no", "classifier", "pos",
                           F.get(F.split(F.col("line"), ": "), 0).alias("metric"),
                           _number(_value_text(F.col("line"))).alias("value"))
    return (parsed.groupBy(*keys, "record_no", "metric")
            .agg(F.first("classifier").alias("classifier"),
                 F.max_by("value", "pos").alias("value")))


def metrics_wide(recs: DataFrame, long: DataFrame, keys=("log_id", "file_path")) -> DataFrame:
    """One row per record with the seven known metrics (null when absent)."""
    wanted = [k for _, k in WIDE_KEYS]
    pivoted = (long.filter(F.col("metric").isin(wanted))
               .groupBy(*keys, "record_no").pivot("metric", wanted).agg(F.first("value")))
    out = recs.select(*keys, "record_no", "classifier").join(pivoted, [*keys, "record_no"], "left")
    return out.select(*keys, "record_no", "classifier",
                      *[F.col(f"`{k}`").cast("double").alias(c) for c, k in WIDE_KEYS])


STRETCH = 1_000_000   # lines whose headers one task counts in order


def metrics_of_lines(lines: DataFrame) -> DataFrame:
    """One row per record of a single log given as (position, line), however long it is.

    Record numbers are counts of headers.  A stretch of lines starts from the headers
    of all stretches before it, so no task sees the whole log.  Metrics before the first
    header form record 0 with a null classifier.
    """
    spark, staged = lines.sparkSession, fresh_dir(lines.sparkSession, "log_lines")
    line, header = F.col("line"), F.col("header")
    name = F.trim(F.get(F.split(line, ": "), 1))
    (lines.select("position", line.startswith(HEADER).alias("header"), _clean(line).alias("line"))
     .filter(header | _is_metric(line))
     .select("position", "header", F.floor(F.col("position") / STRETCH).alias("stretch"),
             F.when(header, name).alias("classifier"),
             F.when(~header, F.get(F.split(line, ": "), 0)).alias("metric"),
             F.when(~header, _number(_value_text(line))).alias("value"))
     .write.parquet(staged))
    useful = spark.read.parquet(staged)
    headers = F.count_if("header")
    before = useful.groupBy("stretch").agg(headers.alias("own")).select(
        "stretch", (F.sum("own").over(Window.orderBy("stretch")) - F.col("own")).alias("before"))
    opens_with_header = useful.agg(F.min_by("header", "position")).first()[0]
    so_far = headers.over(Window.partitionBy("stretch").orderBy("position"))
    numbered = useful.withColumn("so_far", so_far).join(before, "stretch").withColumn(
        "record_no", F.col("before") + F.col("so_far") - (1 if opens_with_header else 0))
    return numbered.groupBy("record_no").agg(
        F.max("classifier").alias("classifier"),
        *[F.max_by("value", F.when(F.col("metric") == key, F.col("position"))).alias(column) for column, key in WIDE_KEYS])
