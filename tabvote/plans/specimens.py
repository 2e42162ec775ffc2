"""Specimen profiling, validation, scaling, shuffling and splitting jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabvote.operators.scaling import apply_minmax, fit_minmax, gaussian_augment
from tabvote.operators.stats import feature_stats, stats_long
from tabvote.operators.validate import quarantine_rows, validation_counts, REASONS
from tabvote.plans.common import (SPLIT_ROWS_SQL, VALID_ROWS_SQL, placed_valid, specimen_inputs,
                                  split_valid, standardized_valid, train_standardized)
from tabvote.session import fresh_dir
from tabvote.sources.tables import read_table


def _profile(spark, folder, stats, group_cols=("dataset",)):
    inp = specimen_inputs(spark, folder)
    agg = feature_stats(inp.valid(), list(group_cols), inp.width, stats)
    agg = agg.join(inp.datasets.select("dataset", "n_features", "feature_names"), "dataset")
    return inp, stats_long(agg, list(group_cols), stats), agg


def feature_mean_std(spark: SparkSession, folder: str) -> DataFrame:
    """Mean and population std of each feature per dataset over valid rows."""
    _, long, _ = _profile(spark, folder, ("mean", "std"))
    return long.select("dataset", "feature_idx", "n", "mean", "std")


FEATURE_MEAN_STD_SQL = "WITH " + VALID_ROWS_SQL + """
SELECT dataset, i::INT AS feature_idx, count(*)::BIGINT AS n,
       avg(features[i + 1]) AS mean, stddev_pop(features[i + 1]) AS std
FROM valid, LATERAL (SELECT unnest(range(n_features)) AS i)
GROUP BY dataset, i
"""


def feature_min_max(spark: SparkSession, folder: str) -> DataFrame:
    """Minimum and maximum of each feature per dataset over valid rows."""
    _, long, _ = _profile(spark, folder, ("min", "max"))
    return long.select("dataset", "feature_idx", "min", "max")


FEATURE_MIN_MAX_SQL = "WITH " + VALID_ROWS_SQL + """
SELECT dataset, i::INT AS feature_idx, min(features[i + 1]) AS min, max(features[i + 1]) AS max
FROM valid, LATERAL (SELECT unnest(range(n_features)) AS i)
GROUP BY dataset, i
"""


def dataset_feature_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean, population std, min and max per dataset feature, with its name."""
    stats = ("mean", "std", "min", "max")
    inp = specimen_inputs(spark, folder)
    agg = feature_stats(inp.valid(), ["dataset"], inp.width, stats)
    agg = agg.join(inp.datasets.select("dataset", "n_features", "feature_names"), "dataset")
    long = stats_long(agg, ["dataset", "feature_names"], stats)
    return long.select("dataset", "feature_idx",
                       F.get("feature_names", F.col("feature_idx")).alias("feature_name"),
                       "n", *stats)


DATASET_FEATURE_PROFILE_SQL = "WITH " + VALID_ROWS_SQL + """
SELECT dataset, i::INT AS feature_idx, any_value(feature_names[i + 1]) AS feature_name,
       count(*)::BIGINT AS n, avg(features[i + 1]) AS mean, stddev_pop(features[i + 1]) AS std,
       min(features[i + 1]) AS min, max(features[i + 1]) AS max
FROM valid JOIN ds USING (dataset), LATERAL (SELECT unnest(range(valid.n_features)) AS i)
GROUP BY dataset, i
"""


def class_feature_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean and population std per dataset, class and feature."""
    inp = specimen_inputs(spark, folder)
    agg = feature_stats(inp.valid(), ["dataset", "label"], inp.width, ("mean", "std"))
    agg = agg.join(inp.datasets.select("dataset", "n_features"), "dataset")
    long = stats_long(agg, ["dataset", "label"], ("mean", "std"))
    return long.select("dataset", F.col("label").cast("int").alias("label"), "feature_idx",
                       "n", "mean", "std")


CLASS_FEATURE_PROFILE_SQL = "WITH " + VALID_ROWS_SQL + """
SELECT dataset, label::INT AS label, i::INT AS feature_idx, count(*)::BIGINT AS n,
       avg(features[i + 1]) AS mean, stddev_pop(features[i + 1]) AS std
FROM valid, LATERAL (SELECT unnest(range(n_features)) AS i)
GROUP BY dataset, label, i
"""


def standardize(spark: SparkSession, folder: str) -> DataFrame:
    """Each feature scaled by its dataset's mean and population std (0 where std is 0)."""
    inp = specimen_inputs(spark, folder)
    return standardized_valid(inp).select("specimen_id", "dataset", "label", "features")


STANDARDIZE_SQL = "WITH " + VALID_ROWS_SQL + """,
st AS (
  SELECT dataset, i, avg(features[i + 1]) AS m, stddev_pop(features[i + 1]) AS s
  FROM valid, LATERAL (SELECT unnest(range(n_features)) AS i) GROUP BY dataset, i),
cells AS (
  SELECT v.specimen_id, v.dataset, v.label, t.i,
         CASE WHEN st.s > 0 THEN (v.features[t.i + 1] - st.m) / st.s ELSE 0.0 END AS x
  FROM valid v, LATERAL (SELECT unnest(range(v.n_features)) AS i) t
  JOIN st ON st.dataset = v.dataset AND st.i = t.i)
SELECT specimen_id, dataset, label, list(x ORDER BY i) AS features
FROM cells GROUP BY specimen_id, dataset, label
"""


def minmax_normalize(spark: SparkSession, folder: str) -> DataFrame:
    """Each feature scaled to (x-min)/(max-min) per dataset; constant features unchanged."""
    inp = specimen_inputs(spark, folder)
    valid = inp.valid()
    stats = fit_minmax(valid, ["dataset"], inp.width)
    return apply_minmax(valid, stats, ["dataset"], inp.width).select(
        "specimen_id", "dataset", "label", "features")


MINMAX_NORMALIZE_SQL = "WITH " + VALID_ROWS_SQL + """,
st AS (
  SELECT dataset, i, min(features[i + 1]) AS lo, max(features[i + 1]) AS hi
  FROM valid, LATERAL (SELECT unnest(range(n_features)) AS i) GROUP BY dataset, i),
cells AS (
  SELECT v.specimen_id, v.dataset, v.label, t.i,
         CASE WHEN st.hi > st.lo THEN (v.features[t.i + 1] - st.lo) / (st.hi - st.lo)
              ELSE v.features[t.i + 1] END AS x
  FROM valid v, LATERAL (SELECT unnest(range(v.n_features)) AS i) t
  JOIN st ON st.dataset = v.dataset AND st.i = t.i)
SELECT specimen_id, dataset, label, list(x ORDER BY i) AS features
FROM cells GROUP BY specimen_id, dataset, label
"""


def gaussian_augment_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Raw valid rows with N(0, 0.1^2) hashed noise added to every value."""
    inp = specimen_inputs(spark, folder)
    return gaussian_augment(inp.valid(), inp.width, 0.1, 42).select(
        "specimen_id", "dataset", "label", "features")


GAUSSIAN_AUGMENT_SQL = "WITH " + VALID_ROWS_SQL + """,
cells AS (
  SELECT v.specimen_id, v.dataset, v.label, t.i,
         v.features[t.i + 1] + 0.1
           * sqrt(-2 * ln((('0x' || substr(md5('42:u1:' || v.specimen_id || ':' || t.i), 1, 8))::BIGINT + 0.5) / 4294967296.0))
           * cos(2 * pi() * (('0x' || substr(md5('42:u2:' || v.specimen_id || ':' || t.i), 1, 8))::BIGINT + 0.5) / 4294967296.0) AS x
  FROM valid v, LATERAL (SELECT unnest(range(v.n_features)) AS i) t)
SELECT specimen_id, dataset, label, list(x ORDER BY i) AS features
FROM cells GROUP BY specimen_id, dataset, label
"""


def shuffle_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Each valid row's 0-based position in its dataset's repeatable shuffle."""
    inp = specimen_inputs(spark, folder)
    return placed_valid(inp).select("specimen_id", "dataset", "pos")


SHUFFLE_ROWS_SQL = "WITH " + SPLIT_ROWS_SQL + """
SELECT specimen_id, dataset, pos FROM splitted
"""


def train_test_split(spark: SparkSession, folder: str) -> DataFrame:
    """Exact-size 80/20 split of each dataset's shuffled valid rows."""
    inp = specimen_inputs(spark, folder)
    return split_valid(inp).select("specimen_id", "dataset", "split")


TRAIN_TEST_SPLIT_SQL = "WITH " + SPLIT_ROWS_SQL + """
SELECT specimen_id, dataset, split FROM splitted
"""


def standardize_train_apply_test(spark: SparkSession, folder: str) -> DataFrame:
    """Standardization fitted on train rows only, applied to train and test rows."""
    inp = specimen_inputs(spark, folder)
    return train_standardized(inp).select("specimen_id", "dataset", "split", "label", "features")


STANDARDIZE_TRAIN_APPLY_TEST_SQL = "WITH " + SPLIT_ROWS_SQL + """,
st AS (
  SELECT dataset, i, avg(features[i + 1]) AS m, stddev_pop(features[i + 1]) AS s
  FROM splitted, LATERAL (SELECT unnest(range(n_features)) AS i)
  WHERE split = 'train' GROUP BY dataset, i),
cells AS (
  SELECT v.specimen_id, v.dataset, v.split, v.label, t.i,
         CASE WHEN st.s > 0 THEN (v.features[t.i + 1] - st.m) / st.s ELSE 0.0 END AS x
  FROM splitted v, LATERAL (SELECT unnest(range(v.n_features)) AS i) t
  JOIN st ON st.dataset = v.dataset AND st.i = t.i)
SELECT specimen_id, dataset, split, label, list(x ORDER BY i) AS features
FROM cells GROUP BY specimen_id, dataset, split, label
"""


def ingest_specimen_validation(spark: SparkSession, folder: str,
                               out_dir: str | None = None) -> DataFrame:
    """Per dataset, rows passing and failing validation by first failed check.

    Invalid rows are written with their reason to a quarantine table.
    """
    inp = specimen_inputs(spark, folder)
    target = out_dir or fresh_dir(spark, "specimen_quarantine")
    quarantine_rows(inp.specimens, inp.datasets).write.mode("errorifexists").parquet(target)
    return validation_counts(inp.specimens, inp.datasets).select(
        "dataset", "n_rows", "n_valid", *REASONS)


INGEST_SPECIMEN_VALIDATION_SQL = """
WITH ds AS (SELECT dataset, n_features, len(class_names) AS n_classes FROM datasets),
r AS (
  SELECT s.dataset,
    CASE WHEN s.features IS NULL THEN 'null_features'
         WHEN len(list_filter(s.features, lambda x: x IS NULL OR isnan(x))) > 0 THEN 'null_element'
         WHEN len(s.features) <> ds.n_features THEN 'wrong_length'
         WHEN s.label IS NULL OR s.label < 0 OR s.label >= ds.n_classes THEN 'bad_label'
    END AS reason
  FROM specimens s JOIN ds USING (dataset))
SELECT dataset, count(*)::BIGINT AS n_rows, count_if(reason IS NULL)::BIGINT AS n_valid,
  count_if(coalesce(reason = 'null_features', false))::BIGINT AS null_features,
  count_if(coalesce(reason = 'null_element', false))::BIGINT AS null_element,
  count_if(coalesce(reason = 'wrong_length', false))::BIGINT AS wrong_length,
  count_if(coalesce(reason = 'bad_label', false))::BIGINT AS bad_label
FROM r GROUP BY dataset
"""


def class_name_consistency(spark: SparkSession, folder: str) -> DataFrame:
    """Specimens whose class_name does not name their label, per dataset and kind."""
    inp = specimen_inputs(spark, folder)
    rows = inp.specimens.join(inp.datasets.select("dataset", "n_classes", "class_names"), "dataset")
    rows = rows.filter(F.col("label").isNotNull() & (F.col("label") >= 0)
                       & (F.col("label") < F.col("n_classes")))
    expected = F.get("class_names", F.col("label"))
    name = F.col("class_name")
    kind = (F.when(name.isNull(), F.lit("null_name"))
            .when(name == expected, F.lit(None))
            .when(F.lower(F.trim(name)) == F.lower(F.trim(expected)), F.lit("case_or_space"))
            .otherwise(F.lit("other")))
    return (rows.withColumn("kind", kind).filter(F.col("kind").isNotNull())
            .groupBy("dataset", "kind").agg(F.count(F.lit(1)).alias("n")))


CLASS_NAME_CONSISTENCY_SQL = """
WITH ds AS (SELECT dataset, len(class_names) AS n_classes, class_names FROM datasets),
r AS (
  SELECT s.dataset,
    CASE WHEN s.class_name IS NULL THEN 'null_name'
         WHEN s.class_name = ds.class_names[s.label + 1] THEN NULL
         WHEN lower(trim(s.class_name)) = lower(trim(ds.class_names[s.label + 1])) THEN 'case_or_space'
         ELSE 'other' END AS kind
  FROM specimens s JOIN ds USING (dataset)
  WHERE s.label IS NOT NULL AND s.label >= 0 AND s.label < ds.n_classes)
SELECT dataset, kind, count(*)::BIGINT AS n FROM r WHERE kind IS NOT NULL GROUP BY dataset, kind
"""


def duplicate_specimens(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of specimens with equal dataset, features, label and measured_at.

    Grouping treats nulls (and null elements) as equal.  The grouping key
    includes the feature values, so a hot dataset spreads over many tasks.
    """
    sp = read_table(spark, folder, "specimens")
    return (sp.groupBy("dataset", "features", "label", "measured_at")
            .agg(F.min("specimen_id").alias("keep_id"), F.count(F.lit(1)).alias("n"))
            .filter(F.col("n") >= 2)
            .select("dataset", "keep_id", "n"))


DUPLICATE_SPECIMENS_SQL = """
SELECT dataset, min(specimen_id) AS keep_id, count(*)::BIGINT AS n
FROM specimens
GROUP BY dataset, features, label, measured_at
HAVING count(*) >= 2
"""


def class_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Per dataset and class: valid rows, their share, how many the 80/20 split
    puts in train and test, and whether it is the dataset's commonest class
    (the accuracy a classifier has to beat)."""
    inp = specimen_inputs(spark, folder)
    rows = split_valid(inp)
    per = rows.groupBy("dataset", "label").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("split") == "train").alias("n_train"),
        F.count_if(F.col("split") == "test").alias("n_test"))
    totals = per.groupBy("dataset").agg(F.sum("n").alias("_total"), F.max("n").alias("_top"))
    return (per.join(totals, "dataset")
            .select("dataset", F.col("label").cast("int").alias("label"),
                    F.col("n").cast("bigint").alias("n"), (F.col("n") / F.col("_total")).alias("share"),
                    F.col("n_train").cast("bigint").alias("n_train"),
                    F.col("n_test").cast("bigint").alias("n_test"),
                    (F.col("n") == F.col("_top")).alias("commonest")))


CLASS_BALANCE_SQL = "WITH " + SPLIT_ROWS_SQL + """,
per AS (
  SELECT dataset, label, count(*) AS n, count_if(split = 'train') AS n_train,
         count_if(split = 'test') AS n_test
  FROM splitted GROUP BY ALL)
SELECT dataset, label::INT AS label, n::BIGINT AS n, n / sum(n) OVER (PARTITION BY dataset) AS share,
       n_train::BIGINT AS n_train, n_test::BIGINT AS n_test,
       n = max(n) OVER (PARTITION BY dataset) AS commonest
FROM per
"""


def instrument_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Per dataset, instrument and feature: valid rows, the instrument's mean,
    and how far it sits from the dataset's mean in dataset standard
    deviations (0 when the feature is constant), to spot biased instruments.

    Both aggregates are partial-aggregated group-bys; the dataset statistics
    are one small row per dataset, joined by broadcast.
    """
    inp = specimen_inputs(spark, folder)
    valid = inp.valid()
    per_inst = feature_stats(valid, ["dataset", "instrument"], inp.width, ("mean",))
    per_inst = per_inst.join(inp.datasets.select("dataset", "n_features"), "dataset")
    inst_long = stats_long(per_inst, ["dataset", "instrument"], ("mean",))
    ds = feature_stats(valid, ["dataset"], inp.width, ("mean", "std"))
    ds = ds.join(inp.datasets.select("dataset", "n_features"), "dataset")
    ds_long = stats_long(ds, ["dataset"], ("mean", "std")).select(
        "dataset", "feature_idx", F.col("mean").alias("ds_mean"), F.col("std").alias("ds_std"))
    shift = F.when(F.col("ds_std") > 0, (F.col("mean") - F.col("ds_mean")) / F.col("ds_std")) \
        .otherwise(F.lit(0.0))
    return (inst_long.join(F.broadcast(ds_long), ["dataset", "feature_idx"])
            .select("dataset", "instrument", "feature_idx", "n", "mean", shift.alias("shift")))


INSTRUMENT_DRIFT_SQL = "WITH " + VALID_ROWS_SQL + """,
cells AS (
  SELECT dataset, instrument, i, features[i + 1] AS x
  FROM valid, LATERAL (SELECT unnest(range(n_features)) AS i)),
dstat AS (SELECT dataset, i, avg(x) AS m, stddev_pop(x) AS s FROM cells GROUP BY ALL),
inst AS (SELECT dataset, instrument, i, count(*) AS n, avg(x) AS m FROM cells GROUP BY ALL)
SELECT inst.dataset, inst.instrument, inst.i::INT AS feature_idx, inst.n::BIGINT AS n, inst.m AS mean,
       CASE WHEN dstat.s > 0 THEN (inst.m - dstat.m) / dstat.s ELSE 0.0 END AS shift
FROM inst JOIN dstat USING (dataset, i)
"""


LATE_INGEST_DAYS = 7


def specimen_ingest_delay(spark: SparkSession, folder: str) -> DataFrame:
    """Per dataset: rows, rows without a measurement time, rows ingested more
    than 7 days after they were measured, and the largest delay in days; a
    fit on rows measured before a date is only complete once late rows for
    that date have arrived."""
    sp = read_table(spark, folder, "specimens")
    delay_us = (F.unix_micros(F.col("ingested_at").cast("timestamp"))
                - F.unix_micros(F.col("measured_at").cast("timestamp")))
    return (sp.groupBy("dataset")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count_if(F.col("measured_at").isNull()).alias("n_unmeasured"),
                 F.count_if(delay_us > F.lit(LATE_INGEST_DAYS * 86400 * 1_000_000)).alias("n_late"),
                 (F.max(delay_us) / F.lit(86400.0 * 1e6)).alias("max_delay_days")))


SPECIMEN_INGEST_DELAY_SQL = """
SELECT dataset, count(*)::BIGINT AS n_rows, count_if(measured_at IS NULL)::BIGINT AS n_unmeasured,
       count_if(ingested_at > measured_at + INTERVAL 7 DAY)::BIGINT AS n_late,
       max(epoch_us(ingested_at) - epoch_us(measured_at)) / 86400e6 AS max_delay_days
FROM specimens GROUP BY dataset
"""
