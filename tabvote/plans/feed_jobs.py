"""Jobs over the raw CSV feed lines: scan, encode, reject, load and summarize."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabvote.operators.feed import latest_deliveries, parse
from tabvote.session import fresh_dir
from tabvote.sources.tables import dataset_dictionary, read_table
from tabvote.sources.text_lines import numbered_lines, read_text

LABELLED_COLUMNS = ["line_id", "dataset", "file_path", "line_no", "features", "label"]


def _parsed(spark, folder, current_only=False):
    lines = read_table(spark, folder, "feed_lines")
    if current_only:
        lines = latest_deliveries(lines)
    return parse(lines, dataset_dictionary(spark, folder))


def csv_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Every non-blank line whose first d fields are numbers: features and the
    raw class name."""
    rows = _parsed(spark, folder)
    ok = F.col("reason").isNull() | (F.col("reason") == "unknown_class")
    return rows.filter(ok).select("line_id", "dataset", "features", "class_name")


def label_encode(spark: SparkSession, folder: str) -> DataFrame:
    """Scanned lines whose class name is exactly one of the dataset's names."""
    rows = _parsed(spark, folder)
    return rows.filter(F.col("reason").isNull()).select("line_id", "dataset", "features", "label")


def ingest_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Every delivery that cannot be loaded, with its reason."""
    rows = _parsed(spark, folder)
    return rows.filter(F.col("reason").isNotNull()).select("line_id", "file_path", "line_no",
                                                           "reason")


def raw_lines_ingest(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Labelled table from the current delivery of every feed line.

    Writes under ``out_dir`` (a fresh folder when not given): the labelled
    table partitioned by dataset, the quarantine of malformed lines with file,
    line number and reason, and per-file counts of blank and unknown-class
    lines.  Returns the labelled table as written.
    """
    out = out_dir or fresh_dir(spark, "raw_lines_ingest")
    rows = _parsed(spark, folder, current_only=True).persist()
    (rows.filter(F.col("reason").isNull()).select(*LABELLED_COLUMNS)
     .write.mode("errorifexists").partitionBy("dataset").parquet(f"{out}/labelled"))
    (rows.filter(F.col("reason").isin("too_few_fields", "malformed_number"))
     .select("file_path", "line_no", "line_id", "reason", "line")
     .write.mode("errorifexists").parquet(f"{out}/quarantine"))
    (rows.groupBy("file_path")
     .agg(F.count_if(F.col("reason") == "blank").alias("n_blank"),
          F.count_if(F.col("reason") == "unknown_class").alias("n_unknown_class"))
     .write.mode("errorifexists").parquet(f"{out}/file_counts"))
    rows.unpersist()
    return spark.read.parquet(f"{out}/labelled").select(*LABELLED_COLUMNS)


def load_landed_files(spark: SparkSession, source: str, datasets: DataFrame, name: Column | None = None,
                      out_dir: str | None = None) -> DataFrame:
    """Labelled table straight from the CSV files under ``source``, with each line's place in its file.

    ``name`` gives a line's original file path, by default the path it is read from; it
    holds the dataset's name after ``landing/``.  Writes the labelled table and the
    quarantine of malformed lines under ``out_dir`` (a fresh folder when not given).
    """
    out = out_dir or fresh_dir(spark, "landed_files")
    (parse(numbered_lines(read_text(spark, source), name), datasets)
     .select("file_path", "position", "dataset", "features", "label", "reason",
             F.when(F.col("reason").isin("too_few_fields", "malformed_number"), F.col("line")).alias("line"))
     .write.parquet(fresh := fresh_dir(spark, "landed_lines")))
    rows = spark.read.parquet(fresh)
    columns = ["file_path", "position", "dataset", "features", "label"]
    (rows.filter("reason IS NULL").select(*columns)
     .write.mode("errorifexists").partitionBy("dataset").parquet(f"{out}/labelled"))
    (rows.filter("line IS NOT NULL").select("file_path", "position", "reason", "line")
     .write.mode("errorifexists").parquet(f"{out}/quarantine"))
    return spark.read.schema(rows.select(*columns).schema).parquet(f"{out}/labelled").select(*columns)


def feed_file_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per landing file: deliveries, distinct lines, load times, and the current
    lines accepted, blank, malformed or of unknown class."""
    lines = read_table(spark, folder, "feed_lines")
    deliveries = lines.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("n_deliveries"),
        F.min("loaded_at").alias("first_loaded_at"), F.max("loaded_at").alias("last_loaded_at"))
    current = parse(latest_deliveries(lines), dataset_dictionary(spark, folder))
    reason = F.col("reason")
    judged = current.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(reason.isNull()).alias("n_accepted"),
        F.count_if(reason == "blank").alias("n_blank"),
        F.count_if(reason.isin("too_few_fields", "malformed_number")).alias("n_malformed"),
        F.count_if(reason == "unknown_class").alias("n_unknown_class"))
    return deliveries.join(judged, "file_path", "left").select(
        "file_path", "n_deliveries",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
          for c in ("n_lines", "n_accepted", "n_blank", "n_malformed", "n_unknown_class")],
        "first_loaded_at", "last_loaded_at")


# DuckDB statement of the parse rules (shared by the feed statements).
PARSED_SQL = r"""
ds AS (SELECT dataset, n_features AS d, class_names FROM datasets),
src AS (
  SELECT f.*, ds.d, ds.class_names,
         regexp_replace(f.line, '\r$', '') AS t
  FROM {lines} f JOIN ds ON ds.dataset = regexp_extract(f.file_path, 'landing/([^/]*)', 1)),
sp AS (
  SELECT *, regexp_full_match(t, '[ \t\n\x0B\f\r]*') AS blank, string_split(t, ',') AS p FROM src),
cut AS (
  SELECT *, list_slice(p, 1, d) AS firsts,
         CASE WHEN len(p) > d THEN array_to_string(list_slice(p, d + 1, len(p)), ',') END AS name
  FROM sp),
judged AS (
  SELECT *,
    CASE WHEN blank THEN 'blank'
         WHEN len(p) < d + 1 THEN 'too_few_fields'
         WHEN NOT list_bool_and(list_transform(firsts, lambda x: regexp_full_match(trim(x), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'))) THEN 'malformed_number'
         WHEN list_position(class_names, name) IS NULL THEN 'unknown_class'
    END AS reason,
    (list_position(class_names, name) - 1)::INT AS label,
    list_transform(firsts, lambda x: trim(x)::DOUBLE) AS features0
  FROM cut)
"""


def _parsed_sql(lines: str) -> str:
    return PARSED_SQL.replace("{lines}", lines)


CURRENT_LINES_SQL = """
cur AS (
  SELECT * FROM feed_lines
  QUALIFY row_number() OVER (PARTITION BY file_path, line_no ORDER BY loaded_at DESC, line_id DESC) = 1),
"""

CSV_SCAN_SQL = "WITH " + _parsed_sql("feed_lines") + """
SELECT line_id, regexp_extract(file_path, 'landing/([^/]*)', 1) AS dataset, features0 AS features,
       name AS class_name
FROM judged WHERE reason IS NULL OR reason = 'unknown_class'
"""

LABEL_ENCODE_SQL = "WITH " + _parsed_sql("feed_lines") + """
SELECT line_id, regexp_extract(file_path, 'landing/([^/]*)', 1) AS dataset, features0 AS features, label
FROM judged WHERE reason IS NULL
"""

INGEST_REJECTS_SQL = "WITH " + _parsed_sql("feed_lines") + """
SELECT line_id, file_path, line_no, reason FROM judged WHERE reason IS NOT NULL
"""

RAW_LINES_INGEST_SQL = "WITH " + CURRENT_LINES_SQL + _parsed_sql("cur") + """
SELECT line_id, regexp_extract(file_path, 'landing/([^/]*)', 1) AS dataset, file_path, line_no,
       features0 AS features, label
FROM judged WHERE reason IS NULL
"""

FEED_FILE_SUMMARY_SQL = "WITH " + CURRENT_LINES_SQL + _parsed_sql("cur") + """,
dl AS (
  SELECT file_path, count(*)::BIGINT AS n_deliveries, min(loaded_at) AS first_loaded_at,
         max(loaded_at) AS last_loaded_at
  FROM feed_lines GROUP BY file_path),
jl AS (
  SELECT file_path, count(*)::BIGINT AS n_lines, count_if(reason IS NULL)::BIGINT AS n_accepted,
         count_if(reason = 'blank')::BIGINT AS n_blank,
         count_if(reason IN ('too_few_fields', 'malformed_number'))::BIGINT AS n_malformed,
         count_if(reason = 'unknown_class')::BIGINT AS n_unknown_class
  FROM judged GROUP BY file_path)
SELECT dl.file_path, n_deliveries, coalesce(n_lines, 0)::BIGINT AS n_lines,
       coalesce(n_accepted, 0)::BIGINT AS n_accepted, coalesce(n_blank, 0)::BIGINT AS n_blank,
       coalesce(n_malformed, 0)::BIGINT AS n_malformed,
       coalesce(n_unknown_class, 0)::BIGINT AS n_unknown_class, first_loaded_at, last_loaded_at
FROM dl LEFT JOIN jl USING (file_path)
"""
