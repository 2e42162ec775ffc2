"""Choosing each member's scaler and main parameter by cross-validation.

Every candidate on every fold is a group of its own, so one set of jobs fits them
all: a dataset's train rows are copied once for each scaler, setting and fold.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabvote import ml
from tabvote.operators import mlp
from tabvote.operators.scaling import apply_minmax, apply_standardizer, fit_minmax, fit_standardizer
from tabvote.plans import ensemble_jobs, kmeans_jobs, svm_jobs
from tabvote.plans.common import class_counts, placed_valid, specimen_inputs, training_rows
from tabvote.session import fresh_dir

FOLDS = 3
SCALERS = {"standard": (fit_standardizer, apply_standardizer, ml.PopulationStandardScalerModel),
           "minmax": (fit_minmax, apply_minmax, ml.MinMaxScalerModel)}
GAMMAS, RATES, CLUSTERS_PER_CLASS = (0.1, 0.5), (0.01, 0.1), (1, 2)
MEMBERS = ("svm", "network", "kmeans")


def setting_of(member: str, choice: int, classes: int) -> float:
    """The member's main parameter: gamma, learning rate or number of clusters."""
    return {"svm": GAMMAS, "network": RATES, "kmeans": [classes * k for k in CLUSTERS_PER_CLASS]}[member][choice]


def _cross_validate(train: DataFrame, width: int) -> list:
    """Rows (dataset, scaler, choice, n, and each member's correct predictions), folds by position."""
    folds = train.withColumn("left_out", F.explode(F.array(*map(F.lit, range(FOLDS))))).withColumn("fits", F.col("pos") % FOLDS != F.col("left_out"))
    scaled = None
    for name, (fit, apply, _) in SCALERS.items():
        part = apply(folds, fit(folds.where("fits"), ["dataset", "left_out"], width), ["dataset", "left_out"], width).withColumn("scaler", F.lit(name))
        scaled = part if scaled is None else scaled.unionByName(part)
    rows = training_rows(scaled.withColumn("choice", F.explode(F.array(F.lit(0), F.lit(1)))).select(
        "specimen_id", "features", "label", "n_classes", "dataset", "scaler", "choice", "fits",
        F.concat_ws("/", "scaler", "choice", "left_out", "dataset").alias("candidate")))
    groups = rows.groupBy("candidate").agg(F.max(F.size("features")).alias("d"), F.max("n_classes").alias("c"), F.max("choice").alias("choice")).collect()
    by_group = lambda member: {r["candidate"]: setting_of(member, r["choice"], r["c"]) for r in groups}
    fitted = ensemble_jobs.fit_members(rows.where("fits"), width, {r["candidate"]: (r["d"], r["c"]) for r in groups}, group="candidate",
                                       k_of=by_group("kmeans"), gamma=by_group("svm"), rate=by_group("network"))
    scored = ensemble_jobs.member_predictions(rows.where("NOT fits"), fitted, width, "candidate")
    found = scored.groupBy("dataset", "scaler", "choice").agg(
        F.count("*").alias("n"), F.max("n_classes").alias("c"), *[F.count_if(F.col(m) == F.col("label")).alias(m) for m in MEMBERS]).collect()
    rows.unpersist()
    return found


def _fit_member(member: str, rows: DataFrame, width: int, dims: dict, setting: dict) -> dict[str, DataFrame]:
    """The tables of one member fitted with each dataset's own setting."""
    spark = rows.sparkSession
    if member == "svm":
        return {"svm": ensemble_jobs.svm_table(spark, svm_jobs.fit_svm_classifier(rows, {g: c for g, (_, c) in dims.items()}, setting), "dataset")}
    if member == "network":
        first = {g: mlp.init_net(d, 8, c, 42) for g, (d, c) in dims.items()}
        return {"network": ensemble_jobs.network_table(spark, mlp.fit(rows, first, 100, setting, "dataset")[0], "dataset")}
    centroids, lookup, _ = kmeans_jobs.fit_kmeans_classifier(rows, width, {g: int(k) for g, k in setting.items()}, allow_fewer=True)
    return {"kmeans": centroids.join(lookup, "dataset").checkpoint()}


def member_tuning(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Per dataset, member, scaler and setting: cross-validated accuracy on train rows, the
    choice, and the chosen chain's accuracy on test rows.

    The chosen scaler and member are refitted on all train rows and saved together as a
    ``pyspark.ml`` pipeline under ``out_dir``, one for each member and scaler, with the
    datasets that chose them; test rows are scored by the saved pipelines.  Datasets with
    fewer than two train rows are left out.
    """
    out = out_dir or fresh_dir(spark, "member_tuning")
    inp = specimen_inputs(spark, folder)
    classes = class_counts(inp)
    rows = placed_valid(inp).select("specimen_id", "dataset", "features", "label", "n_classes", "pos", "split").checkpoint()
    sizes = {r["dataset"]: r["count"] for r in rows.where("split = 'train'").groupBy("dataset").count().collect() if r["count"] > 1}
    known = F.col("dataset").isin(list(sizes))
    train, test = rows.where(known & (F.col("split") == "train")), rows.where(known & (F.col("split") == "test"))
    candidates = [(r["dataset"], m, r["scaler"], float(setting_of(m, r["choice"], r["c"])), r[m])
                  for r in (_cross_validate(train, inp.width) if sizes else []) for m in MEMBERS]
    chosen = {}
    for dataset, member, scaler, setting, correct in sorted(candidates, key=lambda c: (-c[4], c[2] != "standard", c[3])):
        chosen.setdefault((dataset, member), (scaler, setting))
    dims = {g: d for g, d in ensemble_jobs.dims_of(inp).items() if g in sizes}
    accuracy = {}
    for member in MEMBERS if sizes else ():
        parts, stats = [], {}
        by_scaler = {s: F.col("dataset").isin([g for g in sizes if chosen[g, member][0] == s]) for s in {chosen[g, member][0] for g in sizes}}
        for scaler, own in by_scaler.items():
            fit, apply, _ = SCALERS[scaler]
            stats[scaler] = spark.createDataFrame(fit(train.where(own), ["dataset"], inp.width).toArrow())
            parts.append(apply(train.where(own), stats[scaler], ["dataset"], inp.width))
        kept = training_rows(reduce(DataFrame.unionByName, parts))
        tables = _fit_member(member, kept, inp.width, dims, {g: chosen[g, member][1] for g in sizes})
        kept.unpersist()
        kind = {"svm": ml.RbfSvmModel, "network": ml.NetworkModel, "kmeans": ml.KMeansModel}[member]
        for scaler, own in by_scaler.items():
            chain = PipelineModel([SCALERS[scaler][2]().with_tables({"stats": stats[scaler]}),
                                   kind().with_tables({name: t.where(own) for name, t in tables.items()})])
            chain.write().save(f"{out}/{member}-{scaler}")
            scored = PipelineModel.load(f"{out}/{member}-{scaler}").transform(test.where(own))
            for r in scored.groupBy("dataset").agg(F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("a")).collect():
                accuracy[r["dataset"], member] = r["a"]
    result = [(g, m, scaler, setting, sizes[g], correct / sizes[g], chosen[g, m] == (scaler, setting),
               accuracy.get((g, m)) if chosen[g, m] == (scaler, setting) else None) for g, m, scaler, setting, correct in candidates]
    return spark.createDataFrame(result, "dataset string, member string, scaler string, setting double, n_train long, "
                                         "cv_accuracy double, chosen boolean, test_accuracy double")
