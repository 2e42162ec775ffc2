"""k-means jobs over the valid specimens of every dataset (k = class count)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabvote.functions import dense_array
from tabvote.operators import kmeans
from tabvote.operators.metrics import accuracy as accuracy_by
from tabvote.operators.ordering import smallest_per_group
from tabvote.plans.common import (VALID_ROWS_SQL, SpecimenInputs, class_counts, specimen_inputs,
                                  standardized_valid, train_standardized, training_rows)


def first_rows_as_centroids(rows: DataFrame, inp: SpecimenInputs) -> DataFrame:
    """Per dataset, the features of its C valid rows with the smallest ids, as
    clusters 0..C-1 in id order (one row per dataset, for a broadcast join)."""
    firsts = smallest_per_group(rows.select("dataset", "specimen_id", "features", "n_classes"),
                                ["dataset"], ["specimen_id"], "n_classes",
                                most=max(class_counts(inp).values(), default=0))
    return (firsts.groupBy("dataset")
            .agg(F.sort_array(F.collect_list(F.struct("rank", "features"))).alias("_c"))
            .select("dataset", F.transform("_c", lambda s: s["features"]).alias("centroids")))


def centroid_counts(cents: DataFrame) -> dict[str, int]:
    """Clusters per dataset of a centroid table (fewer than C when a dataset
    has fewer valid rows than classes); one row per dataset."""
    return {r["dataset"]: int(r["k"])
            for r in cents.select("dataset", F.size("centroids").alias("k")).collect()}


def _given(spark, folder):
    inp = specimen_inputs(spark, folder)
    rows = standardized_valid(inp)
    return inp, rows, first_rows_as_centroids(rows, inp)


def kmeans_seed(spark: SparkSession, folder: str) -> DataFrame:
    """k-means++ seeds per dataset (k = C) on standardized valid rows."""
    inp = specimen_inputs(spark, folder)
    rows = training_rows(standardized_valid(inp))
    seeds = kmeans.seed(rows, class_counts(inp), inp.width)
    rows.unpersist()
    out = [(g, c, int(i), [float(v) for v in f]) for g, s in seeds.items()
           for c, (i, f) in enumerate(s)]
    return spark.createDataFrame(
        out, "dataset string, cluster int, specimen_id bigint, centroid array<double>")


def kmeans_assign(spark: SparkSession, folder: str) -> DataFrame:
    """Nearest of the given centroids per valid row, with its squared distance."""
    inp, rows, cents = _given(spark, folder)
    return kmeans.with_assignment(rows, cents, inp.max_classes, inp.width).select(
        "specimen_id", "dataset", "cluster", "dist2")


def kmeans_update(spark: SparkSession, folder: str) -> DataFrame:
    """One Lloyd step from the given centroids: size, new centroid and the
    dataset's largest single-coordinate move, for all C clusters."""
    inp, rows, cents = _given(spark, folder)
    sums = kmeans.lloyd_sums(rows, cents, inp.max_classes, inp.width)
    old = (cents.join(inp.datasets.select("dataset", "n_features"), "dataset")
           .select("dataset", "n_features",
                   F.posexplode("centroids").alias("cluster", "old")))
    means = dense_array([F.col(f"m{j}") for j in range(inp.width)], F.col("n_features"))
    joined = old.join(sums, ["dataset", "cluster"], "left")
    new = F.when(F.col("size").isNull(), F.col("old")).otherwise(means)
    step = joined.select("dataset", F.col("cluster").cast("int").alias("cluster"),
                         F.coalesce("size", F.lit(0)).cast("bigint").alias("size"),
                         new.alias("centroid"), "old")
    moved = F.array_max(F.zip_with("centroid", "old", lambda a, b: F.abs(a - b)))
    per_cluster = step.withColumn("_mv", moved)
    move = per_cluster.groupBy("dataset").agg(F.max("_mv").alias("move"))
    return per_cluster.join(move, "dataset").select("dataset", "cluster", "size", "centroid",
                                                    "move")


def cluster_class_map(spark: SparkSession, folder: str) -> DataFrame:
    """Majority label per cluster of the given centroids (0 when empty)."""
    inp, rows, cents = _given(spark, folder)
    assigned = kmeans.with_assignment(rows, cents, inp.max_classes, inp.width)
    return kmeans.class_map(assigned, centroid_counts(cents))


def kmeans_predict(spark: SparkSession, folder: str) -> DataFrame:
    """Class of each valid row's nearest given centroid."""
    inp, rows, cents = _given(spark, folder)
    assigned = kmeans.with_assignment(rows, cents, inp.max_classes, inp.width)
    mapping = kmeans.class_map(assigned, centroid_counts(cents))
    lookup = kmeans.class_lookup(mapping)
    return (assigned.join(F.broadcast(lookup), "dataset")
            .select("specimen_id", "dataset", "label",
                    F.get("class_of", F.col("cluster")).cast("int").alias("prediction")))


def _fit_all(spark, folder):
    inp = specimen_inputs(spark, folder)
    rows = training_rows(standardized_valid(inp))
    model = kmeans.fit(rows, class_counts(inp), inp.width)
    return inp, rows, model


def kmeans_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Fitted centroids per dataset with final sizes, classes and rounds run."""
    inp, rows, model = _fit_all(spark, folder)
    table = model.table(spark)
    assigned = kmeans.with_assignment(rows, table, inp.max_classes, inp.width)
    k_of = {g: len(c) for g, c in model.centroids.items()}
    mapping = kmeans.class_map(assigned, k_of)
    cents = spark.createDataFrame(
        [(g, i, [float(v) for v in c[i]], int(model.rounds[g]))
         for g, c in model.centroids.items() for i in range(len(c))],
        "dataset string, cluster int, centroid array<double>, rounds int")
    rows.unpersist()
    return cents.join(mapping, ["dataset", "cluster"]).select(
        "dataset", "cluster", "centroid", F.col("n").alias("size"), "class", "rounds")


def kmeans_fit_trace(spark: SparkSession, folder: str) -> DataFrame:
    """Move and within-cluster cost of every round of each dataset's fit."""
    _, rows, model = _fit_all(spark, folder)
    rows.unpersist()
    return spark.createDataFrame(
        [(g, r, float(m), float(c)) for g, r, m, c in model.trace],
        "dataset string, round int, move double, cost double")


def eval_rows(spark: SparkSession, folder: str, seed=42, train_ratio=0.8):
    """Inputs, and valid rows split and standardized on train statistics."""
    inp = specimen_inputs(spark, folder)
    rows = training_rows(train_standardized(inp, seed, train_ratio))
    return inp, rows


def split_sizes(rows: DataFrame) -> DataFrame:
    return rows.groupBy("dataset").agg(
        F.count_if(F.col("split") == "train").cast("bigint").alias("n_train"),
        F.count_if(F.col("split") == "test").cast("bigint").alias("n_test"))


def fit_kmeans_classifier(train: DataFrame, width: int, k_of: dict[str, int], max_iter=100,
                          tol=1e-4, seed_value=42, group="dataset", allow_fewer=True):
    """Fitted centroids and their class lookup, both as small tables.

    A group with fewer distinct points than clusters gets one cluster per point;
    without ``allow_fewer`` it gets no model."""
    model = kmeans.fit(train, k_of, width, max_iter, tol, seed_value, group=group,
                       allow_fewer=allow_fewer)
    table = model.table(train.sparkSession, group)
    k_max = max([len(c) for c in model.centroids.values()], default=1)
    lookup = kmeans.class_lookup(kmeans.fitted_class_map(train, model.centroids, group), group)
    # One small row per group, computed once: every later prediction reads it.
    return table, train.sparkSession.createDataFrame(lookup.collect(), lookup.schema), k_max


def kmeans_classifier_eval(spark: SparkSession, folder: str) -> DataFrame:
    """Test accuracy of k-means fitted on each dataset's train rows."""
    inp, rows = eval_rows(spark, folder)
    train = rows.filter(F.col("split") == "train")
    table, lookup, k_max = fit_kmeans_classifier(train, inp.width, class_counts(inp))
    test = rows.filter(F.col("split") == "test")
    pred = kmeans.predict(test, table, lookup, k_max, inp.width)
    acc = accuracy_by(pred, ["dataset"]).select("dataset", "accuracy")
    rows.unpersist()
    return split_sizes(rows).join(acc, "dataset").select("dataset", "n_train", "n_test",
                                                         "accuracy")


# DuckDB statements for the jobs that start from the given centroids (the C
# valid rows with the smallest ids, standardized over all valid rows).
GIVEN_CENTROIDS_SQL = """
st AS (
  SELECT dataset, i, avg(features[i + 1]) AS m, stddev_pop(features[i + 1]) AS s
  FROM valid, LATERAL (SELECT unnest(range(n_features)) AS i) GROUP BY dataset, i),
zc AS (
  SELECT v.specimen_id, v.dataset, v.label, v.n_classes, t.i,
         CASE WHEN st.s > 0 THEN (v.features[t.i + 1] - st.m) / st.s ELSE 0.0 END AS x
  FROM valid v, LATERAL (SELECT unnest(range(v.n_features)) AS i) t
  JOIN st ON st.dataset = v.dataset AND st.i = t.i),
z AS (
  SELECT specimen_id, dataset, label, n_classes, list(x ORDER BY i) AS features
  FROM zc GROUP BY ALL),
cents AS (
  SELECT dataset, (row_number() OVER (PARTITION BY dataset ORDER BY specimen_id) - 1)::INT AS cluster,
         features AS centroid, n_classes
  FROM z QUALIFY cluster < n_classes),
pairs AS (
  SELECT z.specimen_id, z.dataset, z.label, c.cluster, c.centroid,
         list_sum(list_transform(range(len(z.features)),
                  lambda k: (z.features[k + 1] - c.centroid[k + 1]) * (z.features[k + 1] - c.centroid[k + 1]))) AS d2
  FROM z JOIN cents c USING (dataset)),
assigned AS (
  SELECT specimen_id, dataset, label, cluster, d2 AS dist2 FROM pairs
  QUALIFY row_number() OVER (PARTITION BY specimen_id ORDER BY d2, cluster) = 1),
labels AS (
  SELECT dataset, cluster, label, count(*) AS c FROM assigned GROUP BY ALL),
cmap AS (
  SELECT c.dataset, c.cluster,
         coalesce((SELECT l.label FROM labels l WHERE l.dataset = c.dataset AND l.cluster = c.cluster
                   ORDER BY l.c DESC, l.label LIMIT 1), 0)::INT AS class,
         (SELECT count(*) FROM assigned a WHERE a.dataset = c.dataset AND a.cluster = c.cluster)::BIGINT AS n
  FROM cents c)
"""

KMEANS_ASSIGN_SQL = "WITH " + VALID_ROWS_SQL + "," + GIVEN_CENTROIDS_SQL + """
SELECT specimen_id, dataset, cluster, dist2 FROM assigned
"""

CLUSTER_CLASS_MAP_SQL = "WITH " + VALID_ROWS_SQL + "," + GIVEN_CENTROIDS_SQL + """
SELECT dataset, cluster, class, n FROM cmap
"""

KMEANS_PREDICT_SQL = "WITH " + VALID_ROWS_SQL + "," + GIVEN_CENTROIDS_SQL + """
SELECT a.specimen_id, a.dataset, a.label, m.class AS prediction
FROM assigned a JOIN cmap m USING (dataset, cluster)
"""

KMEANS_UPDATE_SQL = "WITH " + VALID_ROWS_SQL + "," + GIVEN_CENTROIDS_SQL + """,
members AS (
  SELECT a.dataset, a.cluster, t.i, avg(z.features[t.i + 1]) AS m, count(*) AS size
  FROM assigned a JOIN z USING (specimen_id), LATERAL (SELECT unnest(range(len(z.features))) AS i) t
  GROUP BY ALL),
newc AS (
  SELECT c.dataset, c.cluster,
         coalesce((SELECT max(size) FROM members m WHERE m.dataset = c.dataset AND m.cluster = c.cluster), 0)::BIGINT AS size,
         CASE WHEN EXISTS (SELECT 1 FROM members m WHERE m.dataset = c.dataset AND m.cluster = c.cluster)
              THEN (SELECT list(m.m ORDER BY m.i) FROM members m WHERE m.dataset = c.dataset AND m.cluster = c.cluster)
              ELSE c.centroid END AS centroid,
         c.centroid AS old
  FROM cents c),
mv AS (
  SELECT dataset, cluster, size, centroid,
         list_max(list_transform(range(len(centroid)), lambda k: abs(centroid[k + 1] - old[k + 1]))) AS mv
  FROM newc)
SELECT dataset, cluster, size, centroid, max(mv) OVER (PARTITION BY dataset) AS move FROM mv
"""
