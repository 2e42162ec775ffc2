"""RBF SVM jobs over the valid specimens of every dataset (gamma 0.1, cost 1)."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabvote.functions import hashed_uniform
from tabvote.operators import kmeans, landmarks, partials, svm
from tabvote.operators.metrics import accuracy as accuracy_by
from tabvote.operators.ordering import first_draws, smallest_per_group
from tabvote.plans.common import (VALID_ROWS_SQL, class_counts, specimen_inputs,
                                  split_valid, standardized_valid, train_standardized,
                                  training_rows)
from tabvote.session import ensure_checkpoint_dir, ship_package

GAMMA = 0.1
COST = 1.0
ROUNDS = 100
SUPPORT_ROWS = 50
LANDMARKS = 256


def rbf(a, b, gamma: float = GAMMA):
    """exp(-gamma * squared distance) of two feature-array columns."""
    sq = F.aggregate(F.zip_with(a, b, lambda x, y: (x - y) * (x - y)), F.lit(0.0),
                     lambda acc, v: acc + v)
    return F.exp(F.lit(-gamma) * sq)


def pair_blocks(rows: DataFrame, group: str = "dataset", rows_per_block: int = 1024) -> DataFrame:
    """Per group, the number of blocks its left rows are cut into for an
    all-pairs job: about ``rows_per_block`` left rows per task."""
    return (rows.groupBy(group).agg(F.count(F.lit(1)).alias("_n"))
            .select(group, F.greatest(F.lit(1), F.ceil(F.col("_n") / rows_per_block))
                    .cast("int").alias("_blocks")))


def rbf_kernel(spark: SparkSession, folder: str) -> DataFrame:
    """K(i, j) for every ordered pair of standardized valid rows of a dataset.

    The output has n^2 rows per dataset.  A dataset's left rows are cut into
    blocks of about a thousand and its right rows are copied to every block,
    so one large dataset is spread over many join tasks instead of one.
    """
    inp = specimen_inputs(spark, folder)
    rows = standardized_valid(inp).select("dataset", "specimen_id", "features")
    blocks = F.broadcast(pair_blocks(rows))
    left = (rows.join(blocks, "dataset")
            .withColumn("_b", F.pmod(F.xxhash64("specimen_id"), F.col("_blocks")).cast("int"))
            .select("dataset", "_b", F.col("specimen_id").alias("i"), F.col("features").alias("fi")))
    right = (rows.join(blocks, "dataset")
             .select("dataset", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)).alias("_b"),
                     F.col("specimen_id").alias("j"), F.col("features").alias("fj")))
    return (left.join(right, ["dataset", "_b"])
            .select("dataset", "i", "j", rbf("fi", "fj").alias("k")))


RBF_KERNEL_SQL = "WITH " + VALID_ROWS_SQL + """,
st AS (
  SELECT dataset, i, avg(features[i + 1]) AS m, stddev_pop(features[i + 1]) AS s
  FROM valid, LATERAL (SELECT unnest(range(n_features)) AS i) GROUP BY dataset, i),
zc AS (
  SELECT v.specimen_id, v.dataset, t.i,
         CASE WHEN st.s > 0 THEN (v.features[t.i + 1] - st.m) / st.s ELSE 0.0 END AS x
  FROM valid v, LATERAL (SELECT unnest(range(v.n_features)) AS i) t
  JOIN st ON st.dataset = v.dataset AND st.i = t.i)
SELECT a.dataset, a.specimen_id AS i, b.specimen_id AS j, exp(-0.1 * sum((a.x - b.x) * (a.x - b.x))) AS k
FROM zc a JOIN zc b ON a.dataset = b.dataset AND a.i = b.i
GROUP BY a.dataset, a.specimen_id, b.specimen_id
"""


def landmark_rows(rows: DataFrame, count: int = LANDMARKS, seed=42) -> DataFrame:
    """Per dataset, the ``count`` rows with the smallest u(seed,'lm',id)."""
    keyed = rows.withColumn("_u", hashed_uniform(seed, "lm", F.col("specimen_id")))
    return first_draws(keyed, "dataset", "_u", "specimen_id", count).drop("_u")


def rbf_kernel_cross(spark: SparkSession, folder: str) -> DataFrame:
    """K between every standardized valid row and its dataset's 256 landmarks.

    The landmarks are bounded (256 rows per dataset of the dictionary) and
    broadcast; each row meets only its own dataset's landmarks, all in one matrix
    step.  The rows are hash-partitioned by id first, so the fan-out runs on every core.
    """
    inp = specimen_inputs(spark, folder)
    ensure_checkpoint_dir(spark)
    rows = standardized_valid(inp).select("dataset", "specimen_id", "features")
    marks: dict[str, list] = {}
    for r in landmark_rows(rows).collect():
        marks.setdefault(r["dataset"], []).append((r["specimen_id"], r["features"]))
    # Every row fans out to 256 pairs: spread the rows over the cluster's
    # cores first, since a small input may arrive as a single partition.
    spread = rows.repartition(max(spark.sparkContext.defaultParallelism, 1), "specimen_id")
    return landmark_kernels(spread, {g: (np.array([i for i, _ in m], dtype=np.int64), np.array([f for _, f in m], dtype=float))
                                     for g, m in marks.items()})


def landmark_kernels(rows: DataFrame, marks: dict[str, tuple[np.ndarray, np.ndarray]], gamma: float = GAMMA) -> DataFrame:
    """The kernel value ``k`` of each row with each of its dataset's ``marks`` (ids, features)."""
    ship_package(rows.sparkSession)
    marks_b = rows.sparkSession.sparkContext.broadcast(marks)

    def run(batches):
        for b in batches:
            for g, idx, X in partials.group_matrices(b, "dataset"):
                names, L = marks_b.value[g]
                for i in range(0, len(idx), 256):
                    # Differences, not products, so that a row and itself give exactly 1.
                    k = np.exp(-gamma * kmeans.sq_distances(X[i:i + 256], L))
                    ids = partials.column_numpy(b, "specimen_id", idx[i:i + 256])
                    yield pa.RecordBatch.from_arrays([pa.repeat(g, k.size), pa.array(np.repeat(ids, len(L))), pa.array(np.tile(names, len(k))), pa.array(k.ravel())],
                                                     names=["dataset", "specimen_id", "landmark_id", "k"])
    return rows.mapInArrow(run, "dataset string, specimen_id bigint, landmark_id bigint, k double")


RBF_KERNEL_CROSS_SQL = "WITH " + VALID_ROWS_SQL + """,
st AS (
  SELECT dataset, i, avg(features[i + 1]) AS m, stddev_pop(features[i + 1]) AS s
  FROM valid, LATERAL (SELECT unnest(range(n_features)) AS i) GROUP BY dataset, i),
zc AS (
  SELECT v.specimen_id, v.dataset, t.i,
         CASE WHEN st.s > 0 THEN (v.features[t.i + 1] - st.m) / st.s ELSE 0.0 END AS x
  FROM valid v, LATERAL (SELECT unnest(range(v.n_features)) AS i) t
  JOIN st ON st.dataset = v.dataset AND st.i = t.i),
lm AS (
  SELECT dataset, specimen_id FROM valid
  QUALIFY row_number() OVER (PARTITION BY dataset ORDER BY
      (('0x' || substr(md5('42:lm:' || specimen_id), 1, 8))::BIGINT + 0.5) / 4294967296.0, specimen_id) <= 256)
SELECT a.dataset, a.specimen_id, b.specimen_id AS landmark_id,
       exp(-0.1 * sum((a.x - b.x) * (a.x - b.x))) AS k
FROM zc a JOIN zc b ON a.dataset = b.dataset AND a.i = b.i
JOIN lm ON lm.dataset = b.dataset AND lm.specimen_id = b.specimen_id
GROUP BY a.dataset, a.specimen_id, b.specimen_id
"""


def svm_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Dual weights above zero per dataset, class and train row after 100 rounds."""
    inp = specimen_inputs(spark, folder)
    split = split_valid(inp).select("specimen_id", "split")
    rows = standardized_valid(inp).join(split, "specimen_id")
    train = training_rows(rows.filter(F.col("split") == "train"))
    sets, alphas, _ = svm.fit_exact(train, class_counts(inp), GAMMA, COST, ROUNDS)
    train.unpersist()
    out = []
    for g, ts in sets.items():
        a = alphas[g]
        for r, c in zip(*a.nonzero()):
            out.append((g, int(c), int(ts.ids[r]), float(a[r, c]), int(ts.Y[r, c])))
    return spark.createDataFrame(
        out, "dataset string, class int, specimen_id bigint, alpha double, y int")


def svm_predict(spark: SparkSession, folder: str) -> DataFrame:
    """Prediction from a fixed support set: the 50 valid rows with the smallest
    u(42,'sv',id) per dataset, each with weight 1."""
    inp = specimen_inputs(spark, folder)
    rows = standardized_valid(inp)
    keyed = rows.withColumn("_u", hashed_uniform(42, "sv", F.col("specimen_id")))
    sup = smallest_per_group(keyed, ["dataset"], ["_u", "specimen_id"], SUPPORT_ROWS)
    model = svm.SVMModel({}, {})
    for r in sup.select("dataset", "specimen_id", "features", "label", "n_classes").collect():
        model.support.setdefault(r["dataset"], []).append(r)
    for g, items in list(model.support.items()):
        ids = np.array([r["specimen_id"] for r in items], dtype=np.int64)
        X = np.array([r["features"] for r in items], dtype=float)
        Y = svm.signs(np.array([r["label"] for r in items]), int(items[0]["n_classes"]))
        model.support[g] = (ids, X, Y)
        model.gamma[g] = GAMMA
    dec = svm.decisions(rows, model)
    return (dec.join(rows.select("specimen_id", "label"), "specimen_id")
            .select("specimen_id", "dataset", "label", "prediction"))


SVM_PREDICT_SQL = "WITH " + VALID_ROWS_SQL + """,
st AS (
  SELECT dataset, i, avg(features[i + 1]) AS m, stddev_pop(features[i + 1]) AS s
  FROM valid, LATERAL (SELECT unnest(range(n_features)) AS i) GROUP BY dataset, i),
zc AS (
  SELECT v.specimen_id, v.dataset, v.label, v.n_classes, t.i,
         CASE WHEN st.s > 0 THEN (v.features[t.i + 1] - st.m) / st.s ELSE 0.0 END AS x
  FROM valid v, LATERAL (SELECT unnest(range(v.n_features)) AS i) t
  JOIN st ON st.dataset = v.dataset AND st.i = t.i),
sv AS (
  SELECT dataset, specimen_id, label FROM valid
  QUALIFY row_number() OVER (PARTITION BY dataset ORDER BY
      (('0x' || substr(md5('42:sv:' || specimen_id), 1, 8))::BIGINT + 0.5) / 4294967296.0, specimen_id) <= 50),
k AS (
  SELECT a.specimen_id, a.dataset, a.label, a.n_classes, sv.label AS sv_label,
         exp(-0.1 * sum((a.x - b.x) * (a.x - b.x))) AS k
  FROM zc a JOIN zc b ON a.dataset = b.dataset AND a.i = b.i
  JOIN sv ON sv.dataset = b.dataset AND sv.specimen_id = b.specimen_id
  GROUP BY a.specimen_id, a.dataset, a.label, a.n_classes, sv.specimen_id, sv.label),
dec AS (
  SELECT k.specimen_id, k.dataset, k.label, c.c,
         round(sum(CASE WHEN k.sv_label = c.c THEN k.k ELSE -k.k END), 9) AS decision
  FROM k, LATERAL (SELECT unnest(range(k.n_classes)) AS c) c
  GROUP BY ALL)
SELECT specimen_id, dataset, label, c::INT AS prediction FROM dec
QUALIFY row_number() OVER (PARTITION BY specimen_id ORDER BY decision DESC, c) = 1
"""


def landmark_maps(train: DataFrame, gamma, groups=None, count: int = LANDMARKS, seed=42,
                  group: str = "dataset", id_col: str = "specimen_id"):
    """Landmark maps (and landmark ids) per group from its ``count`` train rows
    with the smallest u(seed,'lm',id); a bounded table of count rows per group."""
    keyed = train.withColumn("_u", hashed_uniform(seed, "lm", F.col(id_col)))
    if groups is not None:
        keyed = keyed.filter(F.col(group).isin(list(groups)))
    firsts = smallest_per_group(keyed, [group], ["_u", id_col], count)
    marks: dict[str, list] = {}
    for r in firsts.select(group, id_col, "features").collect():
        marks.setdefault(r[group], []).append((r[id_col], r["features"]))
    gammas = gamma if isinstance(gamma, dict) else {g: gamma for g in marks}
    maps, ids = {}, {}
    for g, v in marks.items():
        v.sort()
        ids[g] = np.array([i for i, _ in v], dtype=np.int64)
        maps[g] = landmarks.landmark_map(np.array([f for _, f in v], dtype=float), gammas[g])
    return maps, ids


def fit_svm_classifier(train: DataFrame, classes_of: dict[str, int], gamma=GAMMA, cost=COST,
                       rounds=ROUNDS, group="dataset") -> svm.SVMModel:
    """Weighted support rows of every group, by the exact rule at every size."""
    return svm.support_model(*svm.fit_exact(train, classes_of, gamma, cost, rounds, group=group))


def svm_classifier_eval(spark: SparkSession, folder: str) -> DataFrame:
    """Test accuracy of the SVM fitted on each dataset's train rows."""
    inp = specimen_inputs(spark, folder)
    rows = training_rows(train_standardized(inp))
    model = fit_svm_classifier(rows.filter(F.col("split") == "train"), class_counts(inp))
    test = rows.filter(F.col("split") == "test")
    pred = svm.decisions(test, model).join(test.select("specimen_id", "label"), "specimen_id")
    acc = accuracy_by(pred, ["dataset"]).select("dataset", "accuracy")
    sizes = rows.groupBy("dataset").agg(
        F.count_if(F.col("split") == "train").cast("bigint").alias("n_train"),
        F.count_if(F.col("split") == "test").cast("bigint").alias("n_test"))
    rows.unpersist()
    return sizes.join(acc, "dataset").select("dataset", "n_train", "n_test", "accuracy")



def svm_landmark_eval(spark: SparkSession, folder: str) -> DataFrame:
    """Test accuracy of the landmark SVM: the 256 train rows with the smallest
    u(42,'lm',id) per dataset as landmarks, gamma 0.1, cost 1, no intercept."""
    inp = specimen_inputs(spark, folder)
    rows = training_rows(train_standardized(inp))
    train = rows.filter(F.col("split") == "train")
    maps, ids = landmark_maps(train, GAMMA)
    model = landmarks.fit(train, maps, class_counts(inp), COST, ROUNDS)
    test = rows.filter(F.col("split") == "test")
    pred = landmarks.predictions(test, model).join(test.select("specimen_id", "label"),
                                                   "specimen_id")
    acc = accuracy_by(pred, ["dataset"]).select("dataset", "accuracy")
    sizes = rows.groupBy("dataset").agg(
        F.count_if(F.col("split") == "train").cast("bigint").alias("n_train"),
        F.count_if(F.col("split") == "test").cast("bigint").alias("n_test"))
    n_marks = spark.createDataFrame([(g, len(v)) for g, v in ids.items()],
                                    "dataset string, n_landmarks int")
    rows.unpersist()
    return (sizes.join(n_marks, "dataset").join(acc, "dataset")
            .select("dataset", "n_train", "n_test", "n_landmarks", "accuracy"))
