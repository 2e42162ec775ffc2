"""Structured Streaming jobs: continuous ingest, feature statistics, scoring
and accuracy monitoring.

Every stream reads a table as a file stream, keeps its progress in a
checkpoint folder and runs with ``trigger(availableNow=True)``: it processes
what has arrived and stops, and a restart with the same checkpoint resumes
where it stopped.  Result tables are versioned (``tabvote.sources.store``);
each micro-batch is merged with a "latest wins" rule that gives the same
content when a batch is replayed, so a restart neither loses nor repeats rows.
The merged table itself is the state: nothing grows in the streaming state
store with the number of keys, except for the per-dataset statistics, whose
state has one row per dataset.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabvote.operators import kmeans
from tabvote.operators.feed import parse
from tabvote.operators.scaling import apply_standardizer, fit_standardizer
from tabvote.operators.stats import feature_stats, stats_long
from tabvote.operators.validate import valid_specimens
from tabvote.plans.common import class_counts, specimen_inputs, training_rows
from tabvote.plans.kmeans_jobs import fit_kmeans_classifier
from tabvote.session import fresh_dir
from tabvote.sources import store
from tabvote.sources.tables import dataset_dictionary, read_stream, read_table

FEED_KEY = ["file_path", "line_no"]
FEED_ORDER = ["loaded_at", "line_id"]
FEED_STATE_COLUMNS = ["file_path", "line_no", "loaded_at", "line_id", "dataset", "reason",
                      "features", "label"]
LABELLED_COLUMNS = ["line_id", "dataset", "file_path", "line_no", "features", "label"]


def _run(stream: DataFrame, handler, checkpoint: str, name: str):
    query = (stream.writeStream.queryName(name).foreachBatch(handler)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def _write_once(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write a batch's output unless that batch already wrote it (a replayed
    micro-batch finds the success marker and writes nothing).

    A folder that a crash left unfinished stays as it is and is never read; the
    batch goes to a folder of its own beside it."""
    spark = df.sparkSession
    base, _, name = path.rpartition("/")
    tries = [n for n in store.read_markers(spark, base) if n == name or n.startswith(f"{name}-try")]
    if not any(store.marker_exists(spark, f"{base}/{n}/_SUCCESS") for n in tries):
        path = f"{path}-try{len(tries)}" if tries else path
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)


def _completed(spark: SparkSession, base: str) -> list[str]:
    """Sub-folders of ``base`` whose write finished."""
    return [f"{base}/{n}" for n in store.read_markers(spark, base)
            if store.marker_exists(spark, f"{base}/{n}/_SUCCESS")]


def feed_delta(batch: DataFrame, datasets: DataFrame, extra_keys=()) -> DataFrame:
    """A batch's latest delivery per line with its verdict (kind 'current')
    and its malformed lines (kind 'quarantine'), as one table."""
    keys = [*extra_keys, "file_path", "line_no"]
    best = F.max(F.struct("loaded_at", "line_id", "line")).alias("_m")
    latest = (batch.groupBy(*keys).agg(best)
              .select(*keys, "_m.loaded_at", "_m.line_id", "_m.line"))
    judged = parse(latest, datasets)
    quarantine = (judged.filter(F.col("reason").isin("too_few_fields", "malformed_number"))
                  .select(*extra_keys, "file_path", "line_no", "line_id", "reason", "line"))
    return (judged.select(*extra_keys, *FEED_STATE_COLUMNS).withColumn("kind", F.lit("current"))
            .unionByName(quarantine.withColumn("kind", F.lit("quarantine")),
                         allowMissingColumns=True))


def compact(spark: SparkSession, deltas: list[str], target: str, columns: list[str],
            key_cols: list[str], order_cols: list[str]) -> DataFrame | None:
    """The latest row per key over the 'current' part of every delta folder,
    written as a new version of ``target`` (merge-on-read compaction)."""
    if not deltas:
        return store.read_latest(spark, target)
    parts = [spark.read.option("basePath", d).parquet(d).filter(F.col("kind") == "current")
             .select(*columns) for d in deltas]
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    values = [c for c in columns if c not in key_cols + order_cols]
    best = F.max(F.struct(*order_cols, *values)).alias("_m")
    current = (rows.groupBy(*key_cols).agg(best)
               .select(*key_cols, *[F.col(f"_m.{c}").alias(c) for c in order_cols + values]))
    path = store.write_version(spark, target, current.select(*columns))
    return spark.read.parquet(path)


def accepted_lines(current: DataFrame | None, spark: SparkSession) -> DataFrame:
    if current is None:
        return spark.createDataFrame(
            [], "line_id bigint, dataset string, file_path string, line_no bigint, "
                "features array<double>, label int")
    return current.filter(F.col("reason").isNull()).select(*LABELLED_COLUMNS)


def raw_lines_stream_ingest(spark: SparkSession, folder: str, out_dir: str | None = None,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Maintain the labelled table from feed_lines read as a stream.

    Each micro-batch writes only its delta (latest delivery per line with its
    verdict, and the malformed lines for the quarantine) under
    ``deltas/batch=<id>``, once per batch id; the labelled table is compacted
    from all deltas (latest loaded_at, then larger line_id, per line), so the
    cost of a micro-batch does not grow with the table.  ``out_dir`` holds
    the checkpoint, the deltas and the compacted table; rerunning with the
    same ``out_dir`` resumes the stream.
    """
    out = out_dir or fresh_dir(spark, "raw_lines_stream_ingest")
    datasets = dataset_dictionary(spark, folder)

    def handle(batch: DataFrame, batch_id: int) -> None:
        _write_once(feed_delta(batch, datasets), f"{out}/deltas/batch={batch_id:09d}", ["kind"])

    _run(read_stream(spark, folder, "feed_lines", max_files_per_trigger), handle,
         f"{out}/checkpoint", "raw_lines_stream_ingest")
    current = compact(spark, _completed(spark, f"{out}/deltas"), f"{out}/current",
                      FEED_STATE_COLUMNS, FEED_KEY, FEED_ORDER)
    return accepted_lines(current, spark)


def stream_feature_stats(spark: SparkSession, folder: str, out_dir: str | None = None
                         ) -> DataFrame:
    """Per-dataset feature statistics kept up to date as specimens stream in.

    A streaming aggregation (one state row per dataset) in complete mode;
    every batch writes the whole, small statistics table as a new version.
    """
    out = out_dir or fresh_dir(spark, "stream_feature_stats")
    datasets = dataset_dictionary(spark, folder)
    width = datasets.agg(F.max("n_features")).first()[0] or 0
    stream = valid_specimens(read_stream(spark, folder, "specimens"), datasets)
    stats = feature_stats(stream, ["dataset"], width, ("mean", "std", "min", "max"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        store.write_version(spark, f"{out}/stats", batch)

    query = (stats.writeStream.outputMode("complete").foreachBatch(handle)
             .option("checkpointLocation", f"{out}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    snap = store.read_latest(spark, f"{out}/stats")
    snap = snap.join(datasets.select("dataset", "n_features"), "dataset")
    return stats_long(snap, ["dataset"], ("mean", "std", "min", "max")).select(
        "dataset", "feature_idx", "n", "mean", "std", "min", "max")


MODEL_CUTOFF = "2026-03-01 00:00:00"


def fit_scoring_model(spark: SparkSession, folder: str, cutoff: str = MODEL_CUTOFF):
    """The fixed k-means classifier per dataset, with its standardization,
    fitted on valid rows measured before ``cutoff``: one row per dataset, so a
    stream joins it by broadcast."""
    inp = specimen_inputs(spark, folder)
    when = F.col("measured_at").cast("timestamp")
    train = inp.valid().filter(when < F.to_timestamp(F.lit(cutoff)))
    stats = fit_standardizer(train, ["dataset"], inp.width)
    rows = training_rows(apply_standardizer(train, stats, ["dataset"], inp.width))
    centroids, lookup, _ = fit_kmeans_classifier(rows, inp.width, class_counts(inp),
                                                 allow_fewer=False)
    model = stats.join(centroids, "dataset").join(lookup, "dataset")
    model = spark.createDataFrame(model.collect(), model.schema)
    rows.unpersist()
    return model


def score_rows(specimens_df: DataFrame, inp, model: DataFrame) -> DataFrame:
    """Valid rows of a static or streaming specimens table, standardized with
    the model's statistics and labelled with the nearest centroid's class."""
    valid = valid_specimens(specimens_df, inp.datasets)
    scaled = apply_standardizer(valid, model.select("dataset", "mean", "std"), ["dataset"], inp.width)
    return kmeans.predict(scaled, model.select("dataset", "centroids"),
                          model.select("dataset", "class_of"), inp.max_classes, inp.width).select(
        "specimen_id", "dataset", "prediction")


def specimen_stream_scoring(spark: SparkSession, folder: str, out_dir: str | None = None,
                            cutoff: str = MODEL_CUTOFF) -> DataFrame:
    """Score specimens as they stream in with a fixed k-means classifier per
    dataset, fitted (with its standardization) on valid rows measured before
    ``cutoff``.  Predictions are appended to a table, one file set per batch.  The
    model is saved under ``out_dir``, and a restart goes on with it."""
    out = out_dir or fresh_dir(spark, "specimen_stream_scoring")
    model = store.read_latest(spark, f"{out}/model")
    if model is None:
        store.write_version(spark, f"{out}/model", fit_scoring_model(spark, folder, cutoff))
        model = store.read_latest(spark, f"{out}/model")
    scored = score_rows(read_stream(spark, folder, "specimens"), specimen_inputs(spark, folder), model)

    def handle(batch: DataFrame, batch_id: int) -> None:
        _write_once(batch, f"{out}/predictions/batch={batch_id:09d}")

    _run(scored, handle, f"{out}/checkpoint", "specimen_stream_scoring")
    done = _completed(spark, f"{out}/predictions")
    if not done:
        return spark.createDataFrame([], "specimen_id bigint, dataset string, prediction int")
    return spark.read.parquet(*done).select("specimen_id", "dataset", "prediction")


LATE_LIMIT_HOURS = 6
PRED_KEY = ["run_id", "specimen_id", "member"]


def prediction_stream_accuracy(spark: SparkSession, folder: str, out_dir: str | None = None
                               ) -> DataFrame:
    """Correct and total test predictions per run, member and UTC hour, from
    predictions read as a stream; rows arriving more than 6 hours after they
    were made are ignored, and a re-sent row counts once, with its latest
    value among the kept rows."""
    out = out_dir or fresh_dir(spark, "prediction_stream_accuracy")
    stream = read_stream(spark, folder, "predictions")
    late = F.col("arrived_at").cast("timestamp") > (
        F.col("predicted_at").cast("timestamp") + F.expr(f"INTERVAL {LATE_LIMIT_HOURS} HOURS"))
    kept = stream.filter((F.col("split") == "test") & ~late).select(
        *PRED_KEY, "arrived_at", "pred_id", "prediction", "label", "predicted_at")

    columns = [*PRED_KEY, "arrived_at", "pred_id", "prediction", "label", "predicted_at"]
    values = [c for c in columns if c not in PRED_KEY + ["arrived_at", "pred_id"]]

    def handle(batch: DataFrame, batch_id: int) -> None:
        best = F.max(F.struct("arrived_at", "pred_id", *values)).alias("_m")
        latest = (batch.groupBy(*PRED_KEY).agg(best)
                  .select(*PRED_KEY, *[F.col(f"_m.{c}").alias(c)
                                       for c in ["arrived_at", "pred_id", *values]])
                  .withColumn("kind", F.lit("current")))
        _write_once(latest, f"{out}/deltas/batch={batch_id:09d}", ["kind"])

    _run(kept, handle, f"{out}/checkpoint", "prediction_stream_accuracy")
    current = compact(spark, _completed(spark, f"{out}/deltas"), f"{out}/current", columns,
                      PRED_KEY, ["arrived_at", "pred_id"])
    if current is None:
        return spark.createDataFrame([], "run_id bigint, member string, hour timestamp, n bigint, "
                                         "n_correct bigint, accuracy double")
    hour = F.date_trunc("hour", F.col("predicted_at").cast("timestamp")).alias("hour")
    correct = F.coalesce(F.col("prediction") == F.col("label"), F.lit(False))
    return (current.groupBy("run_id", "member", hour)
            .agg(F.count(F.lit(1)).alias("n"), F.count_if(correct).alias("n_correct"))
            .withColumn("accuracy", F.col("n_correct") / F.col("n")))


def raw_lines_incremental_merge(spark: SparkSession, folder: str, out_dir: str | None = None
                                ) -> DataFrame:
    """Merge feed lines into the labelled table by UTC day of loaded_at, then
    compact.

    The table is kept merge-on-read.  Every day not yet applied gets a delta:
    its latest delivery per line (with the verdict) and its quarantined
    lines, written in one job, partitioned by day, into a new batch folder,
    without reading or rewriting earlier data.  The number of lines applied
    for each day is recorded afterwards: a rerun skips days whose count is
    unchanged, a day with late lines is merged again, and so is a run stopped
    midway.  The current table is the
    latest delivery per (file_path, line_no) over all deltas ("latest
    loaded_at, then larger line_id", which gives the same result whatever the
    order the days are combined in), compacted into a new version of
    ``current``.
    """
    out = out_dir or fresh_dir(spark, "raw_lines_incremental_merge")
    batches = f"{out}/batches"
    lines = read_table(spark, folder, "feed_lines")
    datasets = dataset_dictionary(spark, folder)
    day = F.to_date(F.col("loaded_at").cast("timestamp"))
    # Lines may still land for a day already merged: its count then differs and the day is
    # merged again, which changes nothing for the lines applied before.
    landed = {r["d"].isoformat(): r["count"]
              for r in lines.groupBy(day.alias("d")).count().where("d IS NOT NULL").collect()}
    counts = store.read_latest(spark, f"{out}/applied")
    applied = {r["day"]: r["n"] for r in counts.collect()} if counts is not None else {}
    pending = sorted(d for d, n in landed.items() if applied.get(d) != n)
    if pending:
        batch = lines.filter(day.isin(pending)).withColumn("day", day.cast("string"))
        name = f"b={len(store.read_markers(spark, batches)) + 1:06d}"
        feed_delta(batch, datasets, extra_keys=("day",)).write.mode("errorifexists").partitionBy(
            "day", "kind").parquet(f"{batches}/{name}")
        store.write_version(spark, f"{out}/applied", spark.createDataFrame(
            sorted((applied | landed).items()), "day string, n bigint"))
    current = compact(spark, _completed(spark, batches), f"{out}/current",
                      FEED_STATE_COLUMNS, FEED_KEY, FEED_ORDER)
    return accepted_lines(current, spark)


STREAM_FEATURE_STATS_SQL = """
WITH ds AS (
  SELECT dataset, n_features, len(class_names) AS n_classes FROM datasets),
valid AS (
  SELECT s.*, ds.n_features FROM specimens s JOIN ds USING (dataset)
  WHERE s.features IS NOT NULL
    AND len(list_filter(s.features, lambda x: x IS NULL OR isnan(x))) = 0
    AND len(s.features) = ds.n_features
    AND s.label IS NOT NULL AND s.label >= 0 AND s.label < ds.n_classes)
SELECT dataset, i::INT AS feature_idx, count(*)::BIGINT AS n, avg(features[i + 1]) AS mean,
       stddev_pop(features[i + 1]) AS std, min(features[i + 1]) AS min, max(features[i + 1]) AS max
FROM valid, LATERAL (SELECT unnest(range(n_features)) AS i)
GROUP BY dataset, i
"""

PREDICTION_STREAM_ACCURACY_SQL = """
WITH kept AS (
  SELECT * FROM predictions
  WHERE split = 'test' AND NOT (arrived_at > predicted_at + INTERVAL 6 HOUR)
  QUALIFY row_number() OVER (PARTITION BY run_id, specimen_id, member
                             ORDER BY arrived_at DESC, pred_id DESC) = 1)
SELECT run_id, member, date_trunc('hour', predicted_at) AS hour, count(*)::BIGINT AS n,
       count_if(coalesce(prediction = label, false))::BIGINT AS n_correct,
       count_if(coalesce(prediction = label, false)) / count(*) AS accuracy
FROM kept GROUP BY ALL
"""
