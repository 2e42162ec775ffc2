"""Jobs over result JSON documents: accuracy rows, confusion cells and the
network's per-epoch history, with unparseable documents set aside.

Each body is parsed once by ``from_json`` with a corrupt-record column, so a
truncated document is flagged in its own row instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabvote.session import fresh_dir
from tabvote.sources.tables import read_table

DOC_SCHEMA = ("accuracy map<string,double>, "
              "confusion_matrices map<string,array<array<bigint>>>, "
              "neural_network_history struct<accuracy:array<double>,val_accuracy:array<double>,"
              "loss:array<double>,val_loss:array<double>>, "
              "_corrupt string")
HISTORY = ("accuracy", "val_accuracy", "loss", "val_loss")


def parsed_docs(docs: DataFrame, *extra: str) -> DataFrame:
    """doc_id, run_id, parsed flag, the parsed document ``j`` and ``extra`` columns."""
    j = F.from_json("body", DOC_SCHEMA,
                    {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt"})
    # Validity is judged on its own: a valid document may hold values the schema does not
    # take (they become null), and the parser passes text after the document.  Such text
    # would have to go on both in a list and in an object, which only more values could.
    in_list = F.json_array_length(F.concat(F.lit("["), "body", F.lit("]"))) == 1
    in_object = F.try_parse_json(F.concat(F.lit('{"body":'), "body", F.lit("}"))).isNotNull()
    valid = F.try_parse_json("body").isNotNull() & in_list & in_object & F.ltrim(F.translate("body", "\t\r\n", "   ")).startswith("{")
    return (docs.select("doc_id", "run_id", "file_path", "body", *extra, j.alias("j"))
            .withColumn("parsed", F.coalesce(valid, F.lit(False))))


def accuracy_rows(parsed: DataFrame, *extra: str) -> DataFrame:
    return (parsed.filter("parsed")
            .select("doc_id", "run_id", *extra, F.explode("j.accuracy").alias("classifier", "accuracy")))


def confusion_cells(parsed: DataFrame) -> DataFrame:
    matrices = (parsed.filter("parsed")
                .select("doc_id", F.explode("j.confusion_matrices").alias("classifier", "m")))
    rows = matrices.select("doc_id", "classifier", F.posexplode("m").alias("row_idx", "r"))
    return rows.select("doc_id", "classifier", F.col("row_idx").cast("int"),
                       F.posexplode("r").alias("col_idx", "n")).select(
        "doc_id", "classifier", "row_idx", F.col("col_idx").cast("int"), "n")


def history_epochs(parsed: DataFrame) -> DataFrame:
    hist = parsed.filter(F.col("parsed") & F.col("j.neural_network_history").isNotNull())
    lists = [F.coalesce(F.col(f"j.neural_network_history.{k}"), F.array().cast("array<double>"))
             .alias(k) for k in HISTORY]
    zipped = F.arrays_zip(*lists)
    return hist.select("doc_id", F.posexplode(zipped).alias("pos", "e")).select(
        "doc_id", (F.col("pos") + 1).cast("int").alias("epoch"),
        *[F.col(f"e.{k}").alias(k) for k in HISTORY])


def results_json_scan(spark: SparkSession, folder: str) -> DataFrame:
    """One accuracy row per parsed document and classifier key."""
    return accuracy_rows(parsed_docs(read_table(spark, folder, "result_docs")))


def results_confusion_cells(spark: SparkSession, folder: str) -> DataFrame:
    """One row per document, classifier, true row and predicted column."""
    return confusion_cells(parsed_docs(read_table(spark, folder, "result_docs")))


def results_history_epochs(spark: SparkSession, folder: str) -> DataFrame:
    """One row per epoch of each document's network history."""
    return history_epochs(parsed_docs(read_table(spark, folder, "result_docs")))


def results_docs_ingest(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Per document: parsed or not, and its classifier, cell and epoch counts.

    Writes under ``out_dir`` (a fresh folder when not given) the accuracy rows,
    the confusion cells, the history epochs and the unparseable documents.
    """
    out = out_dir or fresh_dir(spark, "results_docs_ingest")
    parsed = parsed_docs(read_table(spark, folder, "result_docs")).persist()
    accuracy_rows(parsed).write.mode("errorifexists").parquet(f"{out}/accuracy")
    confusion_cells(parsed).write.mode("errorifexists").parquet(f"{out}/confusion_cells")
    history_epochs(parsed).write.mode("errorifexists").parquet(f"{out}/history")
    (parsed.filter(~F.col("parsed")).select("doc_id", "run_id", "file_path", "body")
     .write.mode("errorifexists").parquet(f"{out}/quarantine"))
    cells = F.aggregate(F.map_values(F.coalesce(F.col("j.confusion_matrices"),
                                                F.create_map().cast("map<string,array<array<bigint>>>"))),
                        F.lit(0).cast("bigint"),
                        lambda acc, m: acc + F.aggregate(m, F.lit(0).cast("bigint"),
                                                         lambda a, r: a + F.size(r)))
    hist = F.col("j.neural_network_history")
    epochs = F.when(hist.isNull(), F.lit(0)).otherwise(
        F.greatest(*[F.coalesce(F.size(hist[k]), F.lit(0)) for k in HISTORY]))
    ok = F.col("parsed")
    result = parsed.select(
        "doc_id", "parsed",
        F.when(ok, F.coalesce(F.size("j.accuracy"), F.lit(0))).cast("int").alias("n_classifiers"),
        F.when(ok, cells).cast("bigint").alias("n_cells"),
        F.when(ok, epochs).cast("int").alias("n_epochs"))
    return result


# DuckDB statements: json_valid marks parseable bodies; json_transform reads
# the objects as maps.
DOCS_SQL = """
docs AS (
  SELECT doc_id, run_id, json_valid(body) AS parsed,
         CASE WHEN json_valid(body) THEN json_transform(body,
           '{"accuracy": "MAP(VARCHAR, DOUBLE)", "confusion_matrices": "MAP(VARCHAR, BIGINT[][])",
             "neural_network_history": {"accuracy": "DOUBLE[]", "val_accuracy": "DOUBLE[]",
                                        "loss": "DOUBLE[]", "val_loss": "DOUBLE[]"}}') END AS j
  FROM result_docs)
"""

RESULTS_JSON_SCAN_SQL = "WITH " + DOCS_SQL + """,
e AS (SELECT doc_id, run_id, unnest(map_entries(j.accuracy)) AS kv FROM docs WHERE parsed)
SELECT doc_id, run_id, kv.key AS classifier, kv.value AS accuracy FROM e
"""

RESULTS_CONFUSION_CELLS_SQL = "WITH " + DOCS_SQL + """,
m AS (SELECT doc_id, unnest(map_entries(j.confusion_matrices)) AS kv FROM docs WHERE parsed),
r AS (SELECT doc_id, kv.key AS classifier, unnest(kv.value) AS row,
             generate_subscripts(kv.value, 1) - 1 AS row_idx FROM m)
SELECT doc_id, classifier, row_idx::INT AS row_idx, (generate_subscripts(row, 1) - 1)::INT AS col_idx,
       unnest(row) AS n
FROM r
"""

RESULTS_HISTORY_EPOCHS_SQL = "WITH " + DOCS_SQL + """,
h AS (
  SELECT doc_id, j.neural_network_history AS h FROM docs
  WHERE parsed AND j.neural_network_history IS NOT NULL),
n AS (
  SELECT doc_id, h, greatest(coalesce(len(h.accuracy), 0), coalesce(len(h.val_accuracy), 0),
                             coalesce(len(h.loss), 0), coalesce(len(h.val_loss), 0)) AS n FROM h)
SELECT doc_id, e::INT AS epoch, h.accuracy[e] AS accuracy, h.val_accuracy[e] AS val_accuracy,
       h.loss[e] AS loss, h.val_loss[e] AS val_loss
FROM n, LATERAL (SELECT unnest(range(1, n + 1)) AS e)
"""

RESULTS_DOCS_INGEST_SQL = "WITH " + DOCS_SQL + """
SELECT doc_id, parsed,
  CASE WHEN parsed THEN coalesce(len(map_keys(j.accuracy)), 0) END::INT AS n_classifiers,
  CASE WHEN parsed THEN coalesce(list_sum(list_transform(map_values(j.confusion_matrices), lambda m: coalesce(list_sum(list_transform(m, lambda r: len(r))), 0))), 0) END::BIGINT AS n_cells,
  CASE WHEN parsed THEN CASE WHEN j.neural_network_history IS NULL THEN 0 ELSE
    greatest(coalesce(len(j.neural_network_history.accuracy), 0), coalesce(len(j.neural_network_history.val_accuracy), 0),
             coalesce(len(j.neural_network_history.loss), 0), coalesce(len(j.neural_network_history.val_loss), 0)) END END::INT AS n_epochs
FROM docs
"""
