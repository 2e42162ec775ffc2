"""``pyspark.ml`` stages: two scalers, the three classifiers and their ensemble.

    pipeline = Pipeline(stages=[PopulationStandardScaler(), RbfSvmClassifier(cost=2.0)])
    model = pipeline.fit(train_rows)
    model.write().save(path)
    scored = PipelineModel.load(path).transform(test_rows)

Rows carry the group (``groupCol``, by default ``dataset``), ``specimen_id``,
``features`` (ARRAY<DOUBLE>), ``label`` and ``n_classes``.  Every group is fitted
separately, all groups in the same jobs.  A fitted stage is a few small tables,
which is also how it is saved.  Rows of groups that were not fitted are left out by
the scalers, k-means and the ensemble; the other classifiers predict null for them.
"""

from __future__ import annotations

from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import (DefaultParamsReadable, DefaultParamsReader, DefaultParamsWritable, DefaultParamsWriter,
                             MLReadable, MLReader, MLWritable, MLWriter)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabvote.operators import ensemble, kmeans, mlp, svm
from tabvote.operators.scaling import apply_minmax, apply_standardizer, fit_minmax, fit_standardizer
from tabvote.plans import ensemble_jobs, kmeans_jobs, svm_jobs
from tabvote.plans.common import training_rows


def _param(name: str, meaning: str, kind) -> Param:
    return Param(Params._dummy(), name, meaning, typeConverter=kind)


class _Grouped(Params):
    groupCol = _param("groupCol", "column that names a row's group", TypeConverters.toString)
    predictionCol = _param("predictionCol", "column that classifiers add", TypeConverters.toString)

    def __init__(self):
        super().__init__()
        self._setDefault(groupCol="dataset", predictionCol="prediction")

    def value(self, name: str):
        return self.getOrDefault(self.getParam(name))


class _GroupedEstimator(Estimator, _Grouped, DefaultParamsWritable, DefaultParamsReadable):
    """Parameters are set by keyword; ``defaults`` holds the values of those not given."""

    defaults: dict = {}

    def __init__(self, **values):
        super().__init__()
        self._setDefault(**self.defaults)
        self._set(**values)

    def _fit(self, dataset: DataFrame) -> _GroupedModel:
        tables = {name: dataset.sparkSession.createDataFrame(t.toArrow()) for name, t in self._learn(dataset).items()}
        return self._copyValues(self.model().with_tables(tables))

    def _dims(self, rows: DataFrame) -> dict[str, tuple[int, int]]:
        """(feature count, class count) of each group."""
        group = self.value("groupCol")
        return {r[group]: (r["d"], r["c"]) for r in rows.groupBy(group).agg(
            F.max(F.size("features")).alias("d"), F.max("n_classes").alias("c")).collect()}


class _TableWriter(MLWriter):
    def __init__(self, stage: _GroupedModel):
        super().__init__()
        self.stage = stage

    def saveImpl(self, path: str) -> None:
        DefaultParamsWriter.saveMetadata(self.stage, path, self.sparkSession, {"tables": list(self.stage.tables)})
        for name, table in self.stage.tables.items():
            table.write.parquet(f"{path}/{name}")


class _TableReader(MLReader):
    def __init__(self, kind: type[_GroupedModel]):
        super().__init__()
        self.kind = kind

    def load(self, path: str) -> _GroupedModel:
        saved = DefaultParamsReader.loadMetadata(path, self.sparkSession)
        stage = self.kind().with_tables({name: self.sparkSession.read.parquet(f"{path}/{name}") for name in saved["tables"]})
        stage._resetUid(saved["uid"])
        DefaultParamsReader.getAndSetParams(stage, saved)
        return stage


class _GroupedModel(Model, _Grouped, MLWritable, MLReadable):
    """A fitted stage; ``tables`` holds all it has learned."""

    tables: dict[str, DataFrame] = {}

    def with_tables(self, tables: dict[str, DataFrame]) -> _GroupedModel:
        self.tables = tables
        return self

    def write(self) -> MLWriter:
        return _TableWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _TableReader(cls)


def _width(rows: DataFrame, column: str = "features") -> int:
    return rows.select(F.max(F.size(column))).first()[0] or 0


class PopulationStandardScalerModel(_GroupedModel):
    def _transform(self, dataset: DataFrame) -> DataFrame:
        stats = self.tables["stats"]
        return apply_standardizer(dataset, stats, [self.value("groupCol")], _width(stats, "mean"))


class PopulationStandardScaler(_GroupedEstimator):
    """(x - mean) / population std per group and feature; 0 where std is 0."""

    model = PopulationStandardScalerModel

    def _learn(self, rows: DataFrame) -> dict[str, DataFrame]:
        return {"stats": fit_standardizer(rows, [self.value("groupCol")], _width(rows))}


class MinMaxScalerModel(_GroupedModel):
    def _transform(self, dataset: DataFrame) -> DataFrame:
        stats = self.tables["stats"]
        return apply_minmax(dataset, stats, [self.value("groupCol")], _width(stats, "min"))


class MinMaxScaler(_GroupedEstimator):
    """(x - min) / (max - min) per group and feature; a constant feature is left unchanged."""

    model = MinMaxScalerModel

    def _learn(self, rows: DataFrame) -> dict[str, DataFrame]:
        return {"stats": fit_minmax(rows, [self.value("groupCol")], _width(rows))}


class RbfSvmModel(_GroupedModel):
    def _transform(self, dataset: DataFrame) -> DataFrame:
        group = self.value("groupCol")
        return _matrix_prediction(self, dataset, "svm", {}, ensemble_jobs.svm_of(self.tables["svm"], group))


class RbfSvmClassifier(_GroupedEstimator):
    """One-vs-rest support vector machine with an RBF kernel and no intercept."""

    model = RbfSvmModel
    cost = _param("cost", "largest dual weight", TypeConverters.toFloat)
    gamma = _param("gamma", "factor of the squared distance in the kernel", TypeConverters.toFloat)
    rounds = _param("rounds", "rounds of gradient ascent", TypeConverters.toInt)
    defaults = {"cost": 1.0, "gamma": 0.1, "rounds": 100}

    def _learn(self, rows: DataFrame) -> dict[str, DataFrame]:
        group, classes = self.value("groupCol"), {g: c for g, (_, c) in self._dims(rows).items()}
        fitted = svm_jobs.fit_svm_classifier(rows, classes, self.value("gamma"), self.value("cost"), self.value("rounds"), group)
        return {"svm": ensemble_jobs.svm_table(rows.sparkSession, fitted, group)}


class NetworkModel(_GroupedModel):
    def _transform(self, dataset: DataFrame) -> DataFrame:
        nets = ensemble_jobs.networks_of(self.tables["network"], self.value("groupCol"))
        return _matrix_prediction(self, dataset, "network", nets, svm.SVMModel({}, {}))


class NetworkClassifier(_GroupedEstimator):
    """Network with one hidden layer, ReLU in both layers and full-batch training."""

    model = NetworkModel
    hidden = _param("hidden", "units of the hidden layer", TypeConverters.toInt)
    epochs = _param("epochs", "gradient steps", TypeConverters.toInt)
    learningRate = _param("learningRate", "step size", TypeConverters.toFloat)
    seed = _param("seed", "seed of the first weights", TypeConverters.toInt)
    defaults = {"hidden": 8, "epochs": 100, "learningRate": 0.1, "seed": 42}

    def _learn(self, rows: DataFrame) -> dict[str, DataFrame]:
        group, hidden, seed = (self.value(n) for n in ("groupCol", "hidden", "seed"))
        first = {g: mlp.init_net(d, hidden, c, seed) for g, (d, c) in self._dims(rows).items()}
        kept = training_rows(rows)
        nets = mlp.fit(kept, first, self.value("epochs"), self.value("learningRate"), group)[0]
        kept.unpersist()
        return {"network": ensemble_jobs.network_table(rows.sparkSession, nets, group)}


def _matrix_prediction(stage: _GroupedModel, rows: DataFrame, member: str, nets: dict, model: svm.SVMModel) -> DataFrame:
    scored = ensemble_jobs.matrix_predictions(rows, nets, model, stage.value("groupCol"))
    return scored.select(*rows.columns, F.col(member).alias(stage.value("predictionCol")))


class KMeansModel(_GroupedModel):
    def _transform(self, dataset: DataFrame) -> DataFrame:
        group, fitted = self.value("groupCol"), self.tables["kmeans"]
        sizes = fitted.select(F.max(F.size("centroids")).alias("k"), F.max(F.size(F.get("centroids", F.lit(0)))).alias("d")).first()
        return kmeans.predict(dataset, fitted.select(group, "centroids"), fitted.select(group, "class_of"), sizes["k"] or 1, sizes["d"] or 0,
                              group, out_col=self.value("predictionCol"))


class KMeansClassifier(_GroupedEstimator):
    """k-means with the majority class of each cluster; ``k`` 0 stands for the number of classes."""

    model = KMeansModel
    k = _param("k", "clusters, or 0", TypeConverters.toInt)
    maxIter = _param("maxIter", "most rounds", TypeConverters.toInt)
    tol = _param("tol", "centroid move below which a fit ends", TypeConverters.toFloat)
    seed = _param("seed", "seed of the first centroids", TypeConverters.toInt)
    defaults = {"k": 0, "maxIter": 100, "tol": 1e-4, "seed": 42}

    def _learn(self, rows: DataFrame) -> dict[str, DataFrame]:
        group, dims = self.value("groupCol"), self._dims(rows)
        kept = training_rows(rows)
        centroids, lookup, _ = kmeans_jobs.fit_kmeans_classifier(
            kept, max(d for d, _ in dims.values()), {g: self.value("k") or c for g, (_, c) in dims.items()}, self.value("maxIter"),
            self.value("tol"), self.value("seed"), group, True)
        found = centroids.join(lookup, group).checkpoint()
        kept.unpersist()
        return {"kmeans": found}


class EnsembleModel(_GroupedModel):
    def _transform(self, dataset: DataFrame) -> DataFrame:
        group = self.value("groupCol")
        fitted = ensemble_jobs.ensemble_of(self.tables, group)
        width = max((n.W1.shape[0] for n in fitted.nets.values()), default=0)
        classes = max((n.W2.shape[1] for n in fitted.nets.values()), default=1)
        wide = ensemble_jobs.member_predictions(dataset, fitted, width, group)
        return ensemble.vote(wide, fitted.weights, classes, group, out_col=self.value("predictionCol"))


class EnsembleClassifier(_GroupedEstimator):
    """The three classifiers, each weighted by its training accuracy; adds their predictions too."""

    model = EnsembleModel
    cost, gamma, hidden, epochs = RbfSvmClassifier.cost, RbfSvmClassifier.gamma, NetworkClassifier.hidden, NetworkClassifier.epochs
    learningRate, seed = NetworkClassifier.learningRate, NetworkClassifier.seed
    maxIter, tol = KMeansClassifier.maxIter, KMeansClassifier.tol
    svmRounds = _param("svmRounds", "rounds of gradient ascent", TypeConverters.toInt)
    defaults = {"cost": 1.0, "gamma": 0.1, "svmRounds": 100, **NetworkClassifier.defaults, "maxIter": 100, "tol": 1e-4}

    def _learn(self, rows: DataFrame) -> dict[str, DataFrame]:
        group, dims = self.value("groupCol"), self._dims(rows)
        width = max(d for d, _ in dims.values())
        kept = training_rows(rows)
        names = {"svm_rounds": "svmRounds", "rate": "learningRate", "max_iter": "maxIter"}
        fitted = ensemble_jobs.fit_members(kept, width, dims, group=group, **{
            n: self.value(names.get(n, n)) for n in ("hidden", "epochs", "rate", "gamma", "cost", "svm_rounds", "max_iter", "tol", "seed")})
        weights = ensemble.member_weights(ensemble_jobs.member_predictions(kept, fitted, width, group), group)
        fitted.weights = rows.sparkSession.createDataFrame(weights.toArrow())
        kept.unpersist()
        return fitted.tables(group)
