"""Network jobs over the valid specimens of every dataset (d-8-C ReLU network)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabvote.operators import mlp
from tabvote.operators.metrics import accuracy as accuracy_by
from tabvote.operators.scaling import apply_standardizer, fit_standardizer
from tabvote.plans.common import (VALID_ROWS_SQL, SpecimenInputs, specimen_inputs, split_valid,
                                  standardized_valid, train_standardized, training_rows)

HIDDEN = 8
EPOCHS = 100
RATE = 0.1


def initial_nets(inp: SpecimenInputs, hidden: int = HIDDEN, seed=42) -> dict[str, mlp.Net]:
    """Hashed initial weights for every dataset of the dictionary."""
    dims = inp.datasets.select("dataset", "n_features", "n_classes").collect()
    return {r["dataset"]: mlp.init_net(int(r["n_features"]), hidden, int(r["n_classes"]), seed)
            for r in dims}


def _long(spark, nets: dict[str, mlp.Net]) -> DataFrame:
    rows = [row for g, net in nets.items() for row in net.long_rows(g)]
    return spark.createDataFrame(rows, mlp.LONG_SCHEMA)


def mlp_forward(spark: SparkSession, folder: str) -> DataFrame:
    """Outputs of the initial network for every standardized valid row."""
    inp = specimen_inputs(spark, folder)
    out = mlp.scores(standardized_valid(inp), initial_nets(inp))
    return out.select("specimen_id", "dataset", "outputs")


def mlp_predict(spark: SparkSession, folder: str) -> DataFrame:
    """First largest output of the initial network, with the row's label."""
    inp = specimen_inputs(spark, folder)
    rows = standardized_valid(inp)
    out = mlp.scores(rows, initial_nets(inp))
    return (out.join(rows.select("specimen_id", "label"), "specimen_id")
            .select("specimen_id", "dataset", "label", "prediction"))


def mlp_gradient_step(spark: SparkSession, folder: str) -> DataFrame:
    """Weights after one full-batch update over all valid rows (rate 0.1)."""
    inp = specimen_inputs(spark, folder)
    rows = training_rows(standardized_valid(inp))
    nets, _ = mlp.fit(rows, initial_nets(inp), epochs=1, lr=RATE)
    rows.unpersist()
    return _long(spark, nets)


def mlp_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Weights after 100 epochs over each dataset's train rows."""
    inp = specimen_inputs(spark, folder)
    rows = training_rows(split_standardized_all(inp))
    nets, _ = mlp.fit(rows, initial_nets(inp), EPOCHS, RATE, split="split")
    rows.unpersist()
    return _long(spark, nets)


def split_standardized_all(inp: SpecimenInputs) -> DataFrame:
    """Valid rows standardized over all valid rows, with their split; columns that no fit reads are left out."""
    rows = split_valid(inp).select("specimen_id", "dataset", "features", "label", "split")
    return apply_standardizer(rows, fit_standardizer(inp.valid(), ["dataset"], inp.width), ["dataset"], inp.width)


def training_history(spark: SparkSession, folder: str) -> DataFrame:
    """Train and test loss and accuracy after every epoch of the fit."""
    inp = specimen_inputs(spark, folder)
    rows = training_rows(split_standardized_all(inp))
    _, hist = mlp.fit(rows, initial_nets(inp), EPOCHS, RATE, split="split", history=True)
    rows.unpersist()
    return spark.createDataFrame(
        hist, "dataset string, epoch int, split string, loss double, accuracy double")


def fit_network(train: DataFrame, inp: SpecimenInputs, hidden=HIDDEN, epochs=EPOCHS,
                rate=RATE, seed=42) -> dict[str, mlp.Net]:
    nets, _ = mlp.fit(train, initial_nets(inp, hidden, seed), epochs, rate)
    return nets


def mlp_classifier_eval(spark: SparkSession, folder: str) -> DataFrame:
    """Test accuracy of the network trained on each dataset's train rows."""
    inp = specimen_inputs(spark, folder)
    rows = training_rows(train_standardized(inp))
    nets = fit_network(rows.filter(F.col("split") == "train"), inp)
    test = rows.filter(F.col("split") == "test")
    pred = mlp.scores(test, nets).join(test.select("specimen_id", "label"), "specimen_id")
    acc = accuracy_by(pred, ["dataset"]).select("dataset", "accuracy")
    sizes = rows.groupBy("dataset").agg(
        F.count_if(F.col("split") == "train").cast("bigint").alias("n_train"),
        F.count_if(F.col("split") == "test").cast("bigint").alias("n_test"))
    rows.unpersist()
    return sizes.join(acc, "dataset").select("dataset", "n_train", "n_test", "accuracy")


# The initial network's outputs, from the hashed weights, in DuckDB.
MLP_FORWARD_SQL = "WITH " + VALID_ROWS_SQL + """,
st AS (
  SELECT dataset, i, avg(features[i + 1]) AS m, stddev_pop(features[i + 1]) AS s
  FROM valid, LATERAL (SELECT unnest(range(n_features)) AS i) GROUP BY dataset, i),
x AS (
  SELECT v.specimen_id, v.dataset, v.n_features AS d, v.n_classes, t.i,
         CASE WHEN st.s > 0 THEN (v.features[t.i + 1] - st.m) / st.s ELSE 0.0 END AS x
  FROM valid v, LATERAL (SELECT unnest(range(v.n_features)) AS i) t
  JOIN st ON st.dataset = v.dataset AND st.i = t.i),
h AS (
  SELECT x.specimen_id, x.dataset, x.n_classes, j.j,
         greatest(0.0, sum(x.x * (2 * ((('0x' || substr(md5('42:w1:' || x.i || ':' || j.j), 1, 8))::BIGINT + 0.5) / 4294967296.0) - 1)
                             * sqrt(2.0 / x.d))) AS h
  FROM x, (SELECT unnest(range(8)) AS j) j
  GROUP BY ALL),
o AS (
  SELECT h.specimen_id, h.dataset, c.c,
         greatest(0.0, sum(h.h * (2 * ((('0x' || substr(md5('42:w2:' || h.j || ':' || c.c), 1, 8))::BIGINT + 0.5) / 4294967296.0) - 1)
                             * sqrt(2.0 / 8))) AS o
  FROM h, LATERAL (SELECT unnest(range(h.n_classes)) AS c) c
  GROUP BY ALL)
SELECT specimen_id, dataset, list(o ORDER BY c) AS outputs FROM o GROUP BY ALL
"""

MLP_PREDICT_SQL = "WITH f AS (" + MLP_FORWARD_SQL + """),
valid_labels AS (SELECT specimen_id, label FROM specimens)
SELECT f.specimen_id, f.dataset, s.label,
       (list_position(f.outputs, list_max(f.outputs)) - 1)::INT AS prediction
FROM f JOIN valid_labels s USING (specimen_id)
"""
