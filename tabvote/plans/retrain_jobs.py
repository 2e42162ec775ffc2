"""Retraining from the raw feed: fit each dataset's ensemble on the lines known at
two points in time, compare both on later lines and record which one is current."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabvote.operators.feed import parse
from tabvote.plans.common import SpecimenInputs, standardized_training_rows
from tabvote.plans.ensemble_jobs import (FittedEnsemble, dims_of, evaluate, fit_members, load_ensemble,
                                         score_specimens)
from tabvote.session import fresh_dir
from tabvote.sources import store
from tabvote.sources.tables import dataset_dictionary, dictionary_bounds, read_table

OLD_CUTOFF, NEW_CUTOFF = "2026-05-01 00:00:00", "2026-06-01 00:00:00"


def lines_known_at(lines: DataFrame, old: str, new: str) -> DataFrame:
    """Feed lines by ``part``: as known at ``old``, as known at ``new``, and ``later``,
    the newest text of lines first delivered at ``new`` or after.

    All parts come from one aggregate, so the feed is shuffled once.
    """
    delivery = F.struct("loaded_at", "line_id", "line")
    at = F.col("loaded_at").cast("timestamp")
    before = {name: at < F.to_timestamp(F.lit(time)) for name, time in (("old", old), ("new", new))}
    known = lines.groupBy("file_path", "line_no").agg(
        F.max(F.when(before["old"], delivery)).alias("old"),
        F.max(F.when(before["new"], delivery)).alias("new"),
        F.max(delivery).alias("last"))
    parts = F.array(F.struct(F.lit("old").alias("part"), F.col("old").alias("it")),
                    F.struct(F.lit("new").alias("part"), F.col("new").alias("it")),
                    F.struct(F.lit("later").alias("part"), F.when(F.col("new").isNull(), F.col("last")).alias("it")))
    return (known.select("file_path", "line_no", F.explode(parts).alias("p")).filter("p.it IS NOT NULL")
            .select("file_path", "line_no", "p.part", "p.it.line_id", "p.it.line"))


def fitted_ensemble(inp: SpecimenInputs, saved: str) -> FittedEnsemble:
    """The ensemble recorded under ``saved``; when there is none, one fitted on all valid
    rows, saved and recorded.

    The record is written last, so a fit that was cut off is done again.
    """
    spark = inp.specimens.sparkSession
    record = store.read_latest(spark, saved)
    if record is not None:
        return load_ensemble(spark, record.first()["path"])
    kept, rows, stats = standardized_training_rows(inp.valid().withColumn("split", F.lit("train")), inp.width)
    ensemble = fit_members(rows, inp.width, dims_of(inp))
    ensemble.scaler = stats
    evaluate(spark, rows, inp.width, inp.max_classes, ensemble, None)   # sets the vote weights
    kept.unpersist()
    path = fresh_dir(spark, "ensembles")
    ensemble.save(path)
    store.write_version(spark, saved, spark.createDataFrame([(path,)], "path string"))
    return ensemble


def feed_retrain_promote(spark: SparkSession, folder: str, out_dir: str | None = None,
                         old: str = OLD_CUTOFF, new: str = NEW_CUTOFF) -> DataFrame:
    """Per dataset, the accuracy of the ensembles fitted on the lines known at ``old`` and
    at ``new`` (UTC) on lines that first arrived later; the new one is promoted if no worse.

    Writes under ``out_dir`` (a fresh folder when not given) where each ensemble is saved,
    and ``current_models``: per dataset the cutoff of the ensemble to use.  A rerun
    with the same folder loads the saved ensembles and changes nothing.
    """
    out = out_dir or fresh_dir(spark, "feed_retrain_promote")
    datasets = dataset_dictionary(spark, folder)
    width, max_classes = dictionary_bounds(datasets)
    table = fresh_dir(spark, "feed_retrain_lines")
    (parse(lines_known_at(read_table(spark, folder, "feed_lines"), old, new), datasets)
     .filter("reason IS NULL").select("part", F.col("line_id").alias("specimen_id"), "dataset", "features", "label")
     .write.partitionBy("part").parquet(table))
    labelled = spark.read.schema("specimen_id long, dataset string, features array<double>, label int, part string").parquet(table)

    def inputs(part: str) -> SpecimenInputs:
        return SpecimenInputs(datasets, labelled.filter(F.col("part") == part).drop("part"), width, max_classes)

    def model_folder(cutoff: str) -> str:
        return f"{out}/models/{cutoff[:19].replace(' ', 'T').replace(':', '')}"

    # A fit is many short jobs, so both fits run side by side.
    with ThreadPoolExecutor(2) as pool:
        fits = {part: pool.submit(fitted_ensemble, inputs(part), model_folder(cutoff))
                for part, cutoff in (("old", old), ("new", new))}
        ensembles = {part: fit.result() for part, fit in fits.items()}

    result = labelled.groupBy("dataset").agg(
        *[F.count_if(F.col("part") == part).alias(f"n_{name}") for part, name in (("old", "old"), ("new", "new"), ("later", "eval"))]
    ).filter("n_new > 0 AND n_eval > 0")
    for part, ensemble in ensembles.items():
        right = F.coalesce(F.col("ensemble") == F.col("label"), F.lit(False)).cast("double")
        accuracy = score_specimens(spark, inputs("later"), ensemble).groupBy("dataset").agg(F.avg(right).alias(f"{part}_accuracy"))
        result = result.join(accuracy, "dataset", "left")
    promoted = F.col("old_accuracy").isNull() | (F.col("new_accuracy") >= F.col("old_accuracy"))
    path = store.write_version(spark, f"{out}/comparisons", result.withColumn("promoted", promoted))
    result = spark.read.parquet(path)
    current = result.select("dataset", F.lit(new).alias("decided_at"), F.when(F.col("promoted"), new).otherwise(old).alias("cutoff"))
    store.merge_latest(spark, f"{out}/current_models", current, ["dataset"], ["decided_at"])
    return result.select("dataset", "n_old", "n_new", "n_eval", "old_accuracy", "new_accuracy", "promoted")
