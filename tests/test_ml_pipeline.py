"""Scalers, classifiers and the ensemble as pyspark.ml stages that can be saved."""

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel

from tabvote import ml


@pytest.fixture(scope="module")
def samples(spark):
    """Made-up measurements of two groups with different features and classes."""
    rng = np.random.default_rng(3)
    rows = []
    for sid in range(240):
        g = "a" if sid % 2 else "b"
        d, c = (3, 3) if g == "a" else (4, 2)
        y = int(rng.integers(0, c))
        x = rng.normal(size=d) * 0.5 + 10.0
        x[y % d] += 2.5
        rows.append((sid, g, [float(v) for v in x], y, c))
    df = spark.createDataFrame(rows, "specimen_id long, survey string, features array<double>, label int, n_classes int")
    return df.where("specimen_id < 180"), df.where("specimen_id >= 180")


@pytest.mark.parametrize("scaler, classifier", [
    (ml.PopulationStandardScaler, ml.EnsembleClassifier(epochs=30, svmRounds=30, maxIter=30, groupCol="survey")),
    (ml.PopulationStandardScaler, ml.RbfSvmClassifier(cost=2.0, rounds=30, groupCol="survey")),
    (ml.MinMaxScaler, ml.RbfSvmClassifier(gamma=5.0, groupCol="survey", predictionCol="guess")),
    (ml.PopulationStandardScaler, ml.NetworkClassifier(hidden=6, epochs=60, groupCol="survey")),
    (ml.MinMaxScaler, ml.KMeansClassifier(k=4, groupCol="survey")),
])
def test_saved_chain_predicts_the_same(spark, samples, tmp_path, scaler, classifier):
    train, test = samples
    chain = Pipeline(stages=[scaler(groupCol="survey"), classifier])
    chain.write().save(str(tmp_path / "chain"))
    again = Pipeline.load(str(tmp_path / "chain"))
    assert {p.name: v for p, v in again.getStages()[1].extractParamMap().items()} == {p.name: v for p, v in classifier.extractParamMap().items()}
    model = again.fit(train)
    column = classifier.value("predictionCol")
    scored = {r["specimen_id"]: (r[column], r["label"]) for r in model.transform(test).collect()}
    assert len(scored) == 60
    assert np.mean([p == y for p, y in scored.values()]) > 0.85
    model.write().save(str(tmp_path / "fitted"))
    loaded = PipelineModel.load(str(tmp_path / "fitted"))
    assert {r["specimen_id"]: (r[column], r["label"]) for r in loaded.transform(test).collect()} == scored
    assert loaded.stages[1].uid == model.stages[1].uid


def test_unknown_parameter_is_an_error():
    with pytest.raises(AttributeError):
        ml.RbfSvmClassifier(costs=1.0)
