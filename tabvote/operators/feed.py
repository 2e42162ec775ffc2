"""Parsing raw CSV feed lines into labelled rows.

A line belongs to the dataset named by the path segment after ``landing/``;
d is that dataset's feature count.  One trailing CR is removed.  A line that
is then empty or only white space is *blank*.  Otherwise the line is split at
its first d commas: fewer than d commas is *too_few_fields*; the first d
fields, trimmed of spaces, must each be a complete decimal number, else
*malformed_number*; the rest of the line, untrimmed, is the class name, whose
exact 0-based position in the dataset's class names is the label, else
*unknown_class*.  The reasons are checked in that order.

Everything is a column expression (regular expressions, ``split`` with a
limit and array functions), so parsing runs inside the scan's tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabvote.functions.arrays import DECIMAL_PATTERN

REASONS = ("blank", "too_few_fields", "malformed_number", "unknown_class")
# White space for a blank line: space, tab, LF, VT, FF, CR.
BLANK_PATTERN = r"^[ \t\n\x0B\f\r]*\z"


def dataset_of_path(path: Column) -> Column:
    """The path segment after 'landing/'."""
    return F.regexp_extract(path, r"landing/([^/]*)", 1)


def parse(lines: DataFrame, datasets: DataFrame) -> DataFrame:
    """Every line with dataset, reason (null when accepted), features and
    class_name (set whenever the fields parse) and label (set when accepted).

    Lines whose dataset is not in the dictionary drop out (the dictionary is
    a small table joined by broadcast).
    """
    dims = F.broadcast(datasets.select("dataset", "n_features", "class_names"))
    text = F.regexp_replace(F.col("line"), r"\r\z", "")
    d = F.col("n_features")
    parts = F.split(F.col("_text"), ",", d + 1)
    firsts = F.slice(F.col("_parts"), 1, d)
    numbers_ok = F.forall(firsts, lambda x: F.trim(x).rlike(DECIMAL_PATTERN))
    label = (F.array_position(F.col("class_names"), F.col("_name")) - 1).cast("int")
    parsed = (lines.withColumn("dataset", dataset_of_path(F.col("file_path")))
              .join(dims, "dataset")
              .withColumn("_text", text)
              .withColumn("_blank", F.col("_text").rlike(BLANK_PATTERN))
              .withColumn("_parts", F.when(~F.col("_blank"), parts))
              .withColumn("_few", F.size("_parts") < d + 1)
              .withColumn("_num_ok", F.when(~F.col("_few"), numbers_ok))
              .withColumn("_name", F.when(F.col("_num_ok"), F.get(F.col("_parts"), d))))
    reason = (F.when(F.col("_blank"), F.lit("blank"))
              .when(F.col("_few"), F.lit("too_few_fields"))
              .when(~F.col("_num_ok"), F.lit("malformed_number"))
              .when(F.col("_label") < 0, F.lit("unknown_class")))
    features = F.transform(firsts, lambda x: F.trim(x).cast("double"))
    return (parsed.withColumn("_label", label)
            .withColumn("reason", reason)
            .withColumn("features", F.when(F.col("_num_ok"), features))
            .withColumn("class_name", F.col("_name"))
            .withColumn("label", F.when(F.col("reason").isNull(), F.col("_label")))
            .drop("_text", "_blank", "_parts", "_few", "_num_ok", "_name", "_label",
                  "n_features", "class_names"))


def latest_deliveries(lines: DataFrame) -> DataFrame:
    """The current delivery of every (file_path, line_no): latest loaded_at,
    ties to the larger line_id.

    One hash aggregate keyed by (file_path, line_no), combined map-side; the
    key is fine-grained, so a file holding many lines spreads over tasks.
    """
    best = F.max(F.struct("loaded_at", "line_id", "line")).alias("_m")
    return (lines.groupBy("file_path", "line_no").agg(best)
            .select("file_path", "line_no", F.col("_m.loaded_at").alias("loaded_at"),
                    F.col("_m.line_id").alias("line_id"), F.col("_m.line").alias("line")))
