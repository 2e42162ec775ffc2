"""Ensemble jobs: fit SVM, network and k-means per dataset, weight them by
training accuracy, vote, and evaluate, save or apply the fitted models."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabvote.operators import ensemble, kmeans, mlp, partials, svm
from tabvote.operators.metrics import scorecard
from tabvote.operators.ordering import id_split, shuffled_split
from tabvote.operators.scaling import (apply_minmax, apply_standardizer, fit_minmax,
                                       fit_standardizer, gaussian_augment)
from tabvote.operators.validate import features_reason, quarantine_rows, with_dictionary
from tabvote.plans import kmeans_jobs, svm_jobs
from tabvote.plans import runs as runs_plan
from tabvote.plans.common import (SpecimenInputs, specimen_inputs, split_valid,
                                  standardized_training_rows, train_standardized, training_rows)
from tabvote.session import fresh_dir, ship_package
from tabvote.sources import store

MODELS = ("svm", "network", "kmeans", "ensemble")


@dataclass
class FittedEnsemble:
    """The three members of every group and their vote weights."""
    nets: dict[str, mlp.Net]
    svm_model: svm.SVMModel
    centroids: DataFrame  # group, centroids
    lookup: DataFrame     # group, class_of
    k_max: int
    weights: DataFrame | None = None
    scaler: DataFrame | None = None   # group, mean, std of the raw training features

    def tables(self, group: str = "dataset") -> dict[str, DataFrame]:
        """The fitted parts as small tables."""
        spark = self.centroids.sparkSession
        parts = {"kmeans": self.centroids.join(self.lookup, group), "network": network_table(spark, self.nets, group),
                 "svm": svm_table(spark, self.svm_model, group), "weights": self.weights, "scaler": self.scaler}
        return {name: table for name, table in parts.items() if table is not None}

    def save(self, path: str, group: str = "dataset") -> None:
        """Write the models as tables under ``path`` (one folder per part)."""
        for name, table in self.tables(group).items():
            table.write.mode("errorifexists").parquet(f"{path}/{name}")


def network_table(spark: SparkSession, nets: dict[str, mlp.Net], group: str) -> DataFrame:
    """One row for each weight of every group's network."""
    rows = [r for g, n in nets.items() for r in n.long_rows(g)]
    return spark.createDataFrame(rows, mlp.LONG_SCHEMA.replace("dataset", group))


def svm_table(spark: SparkSession, model: svm.SVMModel, group: str) -> DataFrame:
    """One row for each support row, made from one Arrow table."""
    parts = [(g, ids, X, W) for g, (ids, X, W) in model.support.items() if len(ids)]
    return spark.createDataFrame(pa.table({
        group: pa.array([g for g, ids, _, _ in parts for _ in ids], pa.string()),
        "place": pa.array([i for _, ids, _, _ in parts for i in range(len(ids))], pa.int64()),
        "specimen_id": pa.array(np.concatenate([ids for _, ids, _, _ in parts]) if parts else [], pa.int64()),
        "features": pa.array([list(x) for _, _, X, _ in parts for x in X], pa.list_(pa.float64())),
        "alpha_y": pa.array([list(w) for _, _, _, W in parts for w in W], pa.list_(pa.float64())),
        "gamma": pa.array([float(model.gamma[g]) for g, ids, _, _ in parts for _ in ids], pa.float64())}))


def networks_of(table: DataFrame, group: str) -> dict[str, mlp.Net]:
    """The networks in a table that :func:`network_table` made."""
    nets: dict[str, dict] = {}
    for r in table.collect():
        nets.setdefault(r[group], {}).setdefault(r["param"], []).append((r["i"], r["j"], r["value"]))
    fitted = {}
    for g, params in nets.items():
        arrs = {}
        for name, cells in params.items():
            a = np.zeros((max(c[0] for c in cells) + 1, max(c[1] for c in cells) + 1))
            for i, j, v in cells:
                a[i, j] = v
            arrs[name] = a[0] if name.startswith("b") else a
        fitted[g] = mlp.Net(arrs["W1"], arrs["b1"], arrs["W2"], arrs["b2"])
    return fitted


def svm_of(table: DataFrame, group: str) -> svm.SVMModel:
    """The model in a table that :func:`svm_table` made, its support rows in their first
    order, so that kernel sums are the same."""
    rows: dict[str, list] = {}
    for r in table.orderBy(group, "place").collect():
        rows.setdefault(r[group], []).append(r)
    return svm.SVMModel({g: (np.array([r["specimen_id"] for r in rs], dtype=np.int64), np.array([r["features"] for r in rs], dtype=float),
                             np.array([r["alpha_y"] for r in rs], dtype=float)) for g, rs in rows.items()},
                        {g: rs[0]["gamma"] for g, rs in rows.items()})


def ensemble_of(tables: dict[str, DataFrame], group: str = "dataset") -> FittedEnsemble:
    """The ensemble whose :meth:`FittedEnsemble.tables` these are."""
    km, model, k_max = tables["kmeans"], svm_of(tables["svm"], group), 1
    for r in km.select(group, F.size("centroids").alias("k")).collect():
        k_max = max(k_max, r["k"])
        # A fitted group without support rows has only zero decisions, hence class 0.
        model.support.setdefault(r[group], (np.zeros(0, np.int64), np.zeros((0, 0)), np.zeros((0, 0))))
    return FittedEnsemble(networks_of(tables["network"], group), model, km.select(group, "centroids"),
                          km.select(group, "class_of"), k_max, tables["weights"], tables.get("scaler"))


def load_ensemble(spark: SparkSession, path: str, group: str = "dataset") -> FittedEnsemble:
    """Read a saved ensemble (its tables are model-sized)."""
    names = ["kmeans", "network", "svm", "weights"] + ["scaler"] * store.marker_exists(spark, f"{path}/scaler")
    return ensemble_of({name: spark.read.parquet(f"{path}/{name}") for name in names}, group)


def dims_of(inp: SpecimenInputs) -> dict[str, tuple[int, int]]:
    """(feature count, class count) per dataset of the dictionary."""
    return {r["dataset"]: (int(r["n_features"]), int(r["n_classes"]))
            for r in inp.datasets.select("dataset", "n_features", "n_classes").collect()}


def _per_group(value, groups):
    return value if isinstance(value, dict) else {g: value for g in groups}


def fit_members(train: DataFrame, width: int, dims: dict[str, tuple[int, int]], *, k_of=None,
                hidden=8, epochs=100, rate=0.1, gamma=0.1, cost=1.0, svm_rounds=100,
                max_iter=100, tol=1e-4, seed=42,
                group="dataset", allow_fewer=True) -> FittedEnsemble:
    """Fit the three members on ``train`` (persisted rows) for every group.

    ``dims`` gives each group's (feature count, class count); every other
    parameter is one value for all groups or a dict by group.  ``allow_fewer``
    is that of :func:`kmeans_jobs.fit_kmeans_classifier`.
    """
    classes = {g: c for g, (_, c) in dims.items()}
    k_of = k_of or classes
    hid, seeds = _per_group(hidden, dims), _per_group(seed, dims)
    nets0 = {g: mlp.init_net(d, hid[g], c, seeds[g]) for g, (d, c) in dims.items()}
    # The members' loops are independent and each round is a short job, so
    # they run side by side: Spark schedules jobs from several threads at once.
    with ThreadPoolExecutor(max_workers=3) as pool:
        km = pool.submit(kmeans_jobs.fit_kmeans_classifier, train, width, k_of, max_iter, tol,
                         seed, group, allow_fewer)
        nn = pool.submit(mlp.fit, train, nets0, epochs, rate, group)
        sv = pool.submit(svm_jobs.fit_svm_classifier, train, classes, gamma, cost, svm_rounds,
                         group)
        cents, lookup, k_max = km.result()
        nets = nn.result()[0]
        svm_model = sv.result()
    return FittedEnsemble(nets, svm_model, cents, lookup, k_max)


def member_predictions(rows: DataFrame, fe: FittedEnsemble, width: int, group: str = "dataset") -> DataFrame:
    """Rows with ``svm``, ``network`` and ``kmeans`` prediction columns, and the ``cluster``
    and ``dist2`` of the nearest centroid.

    All members run in one Arrow pass over the rows, and nothing is shuffled.  Rows of
    groups without centroids drop out.
    """
    clusters = {r[group]: (np.array(r["centroids"], dtype=float), np.array(r["class_of"]))
                for r in fe.centroids.join(fe.lookup, group).collect()}
    return matrix_predictions(rows, fe.nets, fe.svm_model, group, clusters)


def matrix_predictions(rows: DataFrame, nets: dict[str, mlp.Net], model: svm.SVMModel, group: str = "dataset",
                       clusters: dict[str, tuple[np.ndarray, np.ndarray]] | None = None) -> DataFrame:
    """Rows with ``svm`` and ``network`` prediction columns, null for a group that a model lacks.

    With ``clusters``, each group's centroids and their classes, also the columns of k-means,
    for the groups that have them.  The models travel as one broadcast variable.
    """
    sc = rows.sparkSession.sparkContext
    ship_package(rows.sparkSession)
    model_b = sc.broadcast((nets, model, clusters))
    keep = list(rows.columns)
    added = [T.StructField("svm", T.IntegerType()), T.StructField("network", T.IntegerType())]
    if clusters is not None:
        added += [T.StructField("cluster", T.IntegerType()), T.StructField("dist2", T.DoubleType()), T.StructField("kmeans", T.IntegerType())]

    def run(batches):
        nets, sm, clusters = model_b.value
        deciders: dict[str, svm.Decider] = {}
        for b in batches:
            n = b.num_rows
            svm_pred, net_pred, cluster, km_pred = (np.full(n, -1, dtype=np.int32) for _ in range(4))
            dist = np.zeros(n)
            for g, idx, X in partials.group_matrices(b, group):
                if clusters is not None:
                    if g not in clusters:
                        continue
                    centroids, class_of = clusters[g]
                    away = kmeans.sq_distances(X, centroids)
                    cluster[idx], dist[idx] = np.argmin(away, axis=1), away.min(axis=1)
                    km_pred[idx] = class_of[cluster[idx]]
                if g in nets:
                    net_pred[idx] = mlp.first_argmax(mlp.forward(nets[g], X)[1])
                if g in sm.support:
                    if g not in deciders:
                        _, S, W = sm.support[g]
                        deciders[g] = svm.Decider(S, W, sm.gamma[g])
                    svm_pred[idx] = deciders[g](X)
            cols = [b.column(c) for c in keep]
            cols += [pa.array(p, mask=p < 0) for p in (svm_pred, net_pred)]
            if clusters is not None:
                cols += [pa.array(cluster), pa.array(dist), pa.array(km_pred)]
            out = pa.RecordBatch.from_arrays(cols, names=keep + [f.name for f in added])
            yield out if clusters is None else out.filter(pa.array(cluster >= 0))

    return rows.select(*keep).mapInArrow(run, T.StructType(rows.select(*keep).schema.fields + added))


def split_counts(rows: DataFrame, group: str = "dataset") -> DataFrame:
    return rows.groupBy(group).agg(
        F.count_if(F.col("split") == "train").cast("bigint").alias("n_train"),
        F.count_if(F.col("split") == "test").cast("bigint").alias("n_test"))


def long_predictions(wide: DataFrame, keys: list[str], models=MODELS) -> DataFrame:
    """One row per key and model with its prediction."""
    stack = F.explode(F.array(*[F.struct(F.lit(m).alias("model"), F.col(m).alias("prediction"))
                                for m in models])).alias("_s")
    return wide.select(*keys, "label", "n_classes", stack).select(
        *keys, "label", "n_classes", "_s.model", "_s.prediction")


def set_weights(fe: FittedEnsemble, scored: DataFrame, group: str = "dataset") -> None:
    """Weigh the members by their predictions of the training rows.

    One small row per group: computed once, then kept as a local table so
    the vote and the saved model do not score the training rows again.
    """
    weights = ensemble.member_weights(scored, group)
    fe.weights = scored.sparkSession.createDataFrame(weights.collect(), weights.schema)


def evaluate(spark: SparkSession, rows: DataFrame, width: int, max_classes: int,
             fe: FittedEnsemble, out: str | None, group: str = "dataset") -> DataFrame:
    """Weights from train rows, votes on test rows; writes the test predictions
    (partitioned by group) and per-model metrics when ``out`` is given, and
    returns the test predictions (read back when written)."""
    # Rows are chosen before the members see them, so each is scored once.
    train, test = (rows.filter(F.col("split") == part) for part in ("train", "test"))
    set_weights(fe, member_predictions(train.select(group, "features", "label", "n_classes"), fe, width, group), group)
    test = ensemble.vote(member_predictions(test, fe, width, group), fe.weights, max_classes, group)
    if out is None:
        return test
    test.write.mode("errorifexists").partitionBy(group).parquet(f"{out}/test_predictions")
    return spark.read.parquet(f"{out}/test_predictions")


def ensemble_train_evaluate(spark: SparkSession, folder: str, out_dir: str | None = None
                            ) -> DataFrame:
    """Flagship: per dataset, shuffle, split 80/20, standardize on train rows,
    fit SVM, network and k-means, weight by train accuracy, vote, and report
    test accuracy of each member and of the ensemble.

    Writes under ``out_dir`` (a fresh folder when not given): the quarantined
    invalid specimens with their reason, the test predictions of every model
    by dataset, the per-model metrics and the fitted models.
    """
    out = out_dir or fresh_dir(spark, "ensemble_train_evaluate")
    inp = specimen_inputs(spark, folder)
    quarantine_rows(inp.specimens, inp.datasets).write.mode("errorifexists").parquet(
        f"{out}/quarantine")
    kept, rows, stats = standardized_training_rows(split_valid(inp), inp.width)
    fe = fit_members(rows.filter(F.col("split") == "train"), inp.width, dims_of(inp),
                     allow_fewer=False)
    fe.scaler = stats
    test = evaluate(spark, rows, inp.width, inp.max_classes, fe, out)
    fe.save(f"{out}/models")
    metrics = scorecard(long_predictions(test, ["dataset", "specimen_id"]), ["dataset", "model"])
    metrics.write.mode("errorifexists").parquet(f"{out}/metrics")
    metrics = spark.read.parquet(f"{out}/metrics")
    acc = metrics.groupBy("dataset").pivot("model", list(MODELS)).agg(F.first("accuracy"))
    result = split_counts(rows).join(acc, "dataset").select(
        "dataset", "n_train", "n_test",
        *[F.col(m).alias(f"{m}_accuracy") for m in MODELS])
    kept.unpersist()
    return result


def ensemble_fit_predict(spark: SparkSession, folder: str, out_dir: str | None = None
                         ) -> DataFrame:
    """Per test specimen: the label and the svm, network, kmeans and ensemble
    predictions; the fitted models and weights are saved for later scoring."""
    out = out_dir or fresh_dir(spark, "ensemble_fit_predict")
    inp = specimen_inputs(spark, folder)
    kept, rows, stats = standardized_training_rows(split_valid(inp), inp.width)
    fe = fit_members(rows.filter(F.col("split") == "train"), inp.width, dims_of(inp))
    fe.scaler = stats
    test = evaluate(spark, rows, inp.width, inp.max_classes, fe, out)
    fe.save(f"{out}/models")
    kept.unpersist()
    return test.select("specimen_id", "dataset", "label", *MODELS)


def score_specimens(spark: SparkSession, inp: SpecimenInputs, fe: FittedEnsemble) -> DataFrame:
    """Member and ensemble predictions of a fitted ensemble for raw specimens.

    Every specimen whose features can be scored gets a row if its dataset has a
    model; labels play no part."""
    usable = with_dictionary(inp.specimens, inp.datasets).filter(features_reason().isNull())
    scaled = apply_standardizer(usable, fe.scaler, ["dataset"], inp.width)
    wide = member_predictions(
        scaled.select("specimen_id", "dataset", "features", "label", "n_classes"), fe, inp.width)
    return ensemble.vote(wide, fe.weights, inp.max_classes).select(
        "specimen_id", "dataset", "label", *MODELS)


def model_scoring_from_saved(spark: SparkSession, folder: str, models: str | None = None
                             ) -> DataFrame:
    """Score all specimens with the ensembles saved under ``models``, without refitting.

    ``models`` is the ``models`` folder that :func:`ensemble_fit_predict` writes;
    when not given, that job runs first."""
    if models is None:
        out = fresh_dir(spark, "model_scoring_from_saved")
        ensemble_fit_predict(spark, folder, out)
        models = f"{out}/models"
    return score_specimens(spark, specimen_inputs(spark, folder), load_ensemble(spark, models))


FLOORS = {"svm": 0.80, "network": 0.80, "kmeans": 0.70, "ensemble": 0.85}


def incomplete_rows(table: DataFrame, n_features: int, n_classes: int) -> DataFrame:
    """Rows of a labelled table (id, features, label) that :func:`labelled_table_eval`
    cannot use, with the ``reason``: bad_features, wrong_length or bad_label."""
    return table.withColumn("reason", _unusable(n_features, n_classes)).where("reason IS NOT NULL")


def _unusable(n_features: int, n_classes: int):
    bad = F.col("features").isNull() | F.exists("features", lambda x: x.isNull() | F.isnan(x))
    return (F.when(bad, "bad_features").when(F.size("features") != n_features, "wrong_length")
            .when(~F.coalesce(F.col("label").between(0, n_classes - 1), F.lit(False)), "bad_label"))


def labelled_table_eval(table: DataFrame, n_features: int, n_classes: int, seed=42, train_ratio=0.8,
                        name: str = "table") -> DataFrame:
    """Shuffle, split, standardize on train rows, fit the three members and
    the vote on a labelled table (id, features, label), and report n_test and
    test accuracy per model.  :func:`incomplete_rows` lists the rows that cannot be used."""
    spark = table.sparkSession
    rows = (table.select(F.lit(name).alias("dataset"), F.col("id").alias("specimen_id"),
                         "features", F.col("label").cast("int").alias("label"))
            .withColumn("n_classes", F.lit(n_classes)))
    rows, width = rows.filter(_unusable(n_features, n_classes).isNull()), n_features
    split = shuffled_split(rows, seed, train_ratio)
    stats = fit_standardizer(split.filter(F.col("split") == "train"), ["dataset"], width)
    data = training_rows(apply_standardizer(split, stats, ["dataset"], width))
    fe = fit_members(data.filter(F.col("split") == "train"), width, {name: (width, n_classes)},
                     seed=seed)
    test = evaluate(spark, data, width, n_classes, fe, None)
    long = long_predictions(test, ["dataset", "specimen_id"])
    data.unpersist()
    return (long.groupBy("model")
            .agg(F.count(F.lit(1)).cast("bigint").alias("n_test"),
                 F.avg(F.coalesce((F.col("prediction") == F.col("label")).cast("double"),
                                  F.lit(0.0))).alias("accuracy")))


def _accuracy_by(test: DataFrame, model: str, group: str = "dataset") -> DataFrame:
    return test.groupBy(group).agg(
        F.avg(F.coalesce((F.col(model) == F.col("label")).cast("double"), F.lit(0.0)))
        .alias("accuracy"))


def augment_train_evaluate(spark: SparkSession, folder: str) -> DataFrame:
    """Ensemble test accuracy when the standardized train rows carry Gaussian
    noise (std 0.1, hashed, seed 42); test rows stay clean."""
    inp = specimen_inputs(spark, folder)
    rows = train_standardized(inp)
    noisy = gaussian_augment(rows.filter(F.col("split") == "train"), inp.width, 0.1, 42)
    data = training_rows(noisy.unionByName(rows.filter(F.col("split") == "test")))
    fe = fit_members(data.filter(F.col("split") == "train"), inp.width, dims_of(inp))
    test = evaluate(spark, data, inp.width, inp.max_classes, fe, None)
    data.unpersist()
    return (split_counts(data).join(_accuracy_by(test, "ensemble"), "dataset")
            .select("dataset", "n_train", "n_test", "accuracy"))


def quality_gate_floors(spark: SparkSession, folder: str) -> DataFrame:
    """Each model's test accuracy per dataset against its floor, after min-max
    scaling over the valid rows and a positional split in id order."""
    inp = specimen_inputs(spark, folder)
    kept = training_rows(id_split(inp.valid()))
    bounds = fit_minmax(kept, ["dataset"], inp.width)
    data = apply_minmax(kept, spark.createDataFrame(bounds.collect(), bounds.schema), ["dataset"], inp.width)
    fe = fit_members(data.filter(F.col("split") == "train"), inp.width, dims_of(inp))
    test = evaluate(spark, data, inp.width, inp.max_classes, fe, None)
    floors = spark.createDataFrame(list(FLOORS.items()), "model string, floor double")
    acc = long_predictions(test, ["dataset", "specimen_id"]).groupBy("dataset", "model").agg(
        F.avg(F.coalesce((F.col("prediction") == F.col("label")).cast("double"), F.lit(0.0)))
        .alias("accuracy"))
    kept.unpersist()
    return (acc.join(F.broadcast(floors), "model")
            .select("dataset", "model", "accuracy", "floor",
                    (F.col("accuracy") > F.col("floor")).alias("passed")))


SCORING_CUTOFF = "2026-04-01 00:00:00"


def ensemble_score_new_rows(spark: SparkSession, folder: str, out_dir: str | None = None,
                            cutoff: str = SCORING_CUTOFF) -> DataFrame:
    """Fit on valid specimens measured before ``cutoff`` (UTC) and score every
    valid specimen measured at or after it.

    Writes the fitted models as a new version and appends the predictions to a
    table partitioned by run and dataset, under ``out_dir`` (a fresh folder when
    not given); returns this run's predictions.
    """
    out = out_dir or fresh_dir(spark, "ensemble_score_new_rows")
    inp = specimen_inputs(spark, folder)
    when = F.col("measured_at").cast("timestamp")
    cut = F.to_timestamp(F.lit(cutoff))
    rows = (inp.valid().filter(when.isNotNull())
            .withColumn("split", F.when(when < cut, F.lit("train")).otherwise(F.lit("test"))))
    kept, data, stats = standardized_training_rows(rows, inp.width)
    fe = fit_members(data.filter(F.col("split") == "train"), inp.width, dims_of(inp))
    fe.scaler = stats
    scored = evaluate(spark, data, inp.width, inp.max_classes, fe, None)
    fe.save(store.next_version_path(spark, f"{out}/models"))
    preds = scored.select("specimen_id", "dataset", "label", *MODELS)
    path = store.write_version(spark, f"{out}/predictions", preds, ["dataset"])
    kept.unpersist()
    return spark.read.schema(preds.schema).parquet(path).select(
        "specimen_id", "dataset", "label", *MODELS)


def run_replay_eval(spark: SparkSession, folder: str) -> DataFrame:
    """Refit every finished run's ensemble with the run's own parameters on its
    dataset's valid specimens and report its test accuracy.

    Runs are the groups: every run gets its own split (its seed and train
    ratio), scaler and members, all fitted together.
    """
    inp = specimen_inputs(spark, folder)
    params = runs_plan.run_params_resolved(spark, folder).filter(F.col("status") == "finished")
    p = {r["run_id"]: r for r in params.collect()}
    dims_ds = dims_of(inp)
    rows = inp.valid().join(
        params.select("run_id", "dataset", "seed", "train_ratio"), "dataset").withColumn(
        "run", F.col("run_id").cast("string"))
    split = shuffled_split(rows, "seed", "train_ratio", group_cols=("run",))
    stats = fit_standardizer(split.filter(F.col("split") == "train"), ["run"], inp.width)
    data = training_rows(apply_standardizer(split, stats, ["run"], inp.width))
    keys = {str(k): v for k, v in p.items() if v["dataset"] in dims_ds}
    dims = {k: dims_ds[v["dataset"]] for k, v in keys.items()}
    fe = fit_members(
        data.filter(F.col("split") == "train"), inp.width, dims,
        k_of={k: int(v["k"]) for k, v in keys.items()},
        hidden={k: int(v["hidden"]) for k, v in keys.items()},
        epochs={k: int(v["epochs"]) for k, v in keys.items()},
        rate={k: float(v["learning_rate"]) for k, v in keys.items()},
        gamma={k: float(v["gamma"]) for k, v in keys.items()},
        cost={k: float(v["cost"]) for k, v in keys.items()},
        max_iter={k: int(v["max_iter"]) for k, v in keys.items()},
        tol={k: float(v["tolerance"]) for k, v in keys.items()},
        seed={k: int(v["seed"]) for k, v in keys.items()},
        group="run")
    max_classes = max((c for _, c in dims.values()), default=1)
    test = evaluate(spark, data, inp.width, max_classes, fe, None, group="run")
    sizes = split_counts(data, "run")
    data.unpersist()
    return (sizes.join(_accuracy_by(test, "ensemble", "run"), "run")
            .join(data.select("run", "run_id", "dataset").distinct(), "run")
            .select("run_id", "dataset", "n_train", "n_test", "accuracy"))
