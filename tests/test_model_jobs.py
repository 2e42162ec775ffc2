"""The model jobs on the real tables against direct NumPy versions of their
rules, and their held-out accuracy against the commonest label."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabvote.functions import hashed_uniform_py
from tabvote.operators import mlp
from tabvote.plans import ensemble_jobs, kmeans_jobs, mlp_jobs, specimens, svm_jobs
from tabvote.plans.common import specimen_inputs
from tabvote.streaming import jobs as streaming


@pytest.fixture(scope="module")
def standardized(spark, sf001):
    """Standardized valid rows and their split, per dataset, as NumPy arrays."""
    rows = specimens.standardize(spark, sf001).join(
        specimens.train_test_split(spark, sf001), ["specimen_id", "dataset"]).collect()
    by = {}
    for r in sorted(rows, key=lambda r: r["specimen_id"]):
        by.setdefault(r["dataset"], []).append(r)
    out = {}
    for g, rs in by.items():
        out[g] = (np.array([r["specimen_id"] for r in rs]), np.array([r["features"] for r in rs]),
                  np.array([r["label"] for r in rs]), np.array([r["split"] for r in rs]))
    return out


@pytest.fixture(scope="module")
def classes(spark, sf001):
    return {r["dataset"]: len(r["class_names"])
            for r in spark.read.parquet(f"{sf001}/datasets.parquet").collect()}


def _np_seeds(ids, X, k):
    u0 = np.array([hashed_uniform_py(42, "seed", 0, i) for i in ids])
    order = np.lexsort((ids, u0))
    chosen = [order[0]]
    for r in range(1, k):
        d2 = np.min(((X[:, None, :] - X[chosen][None]) ** 2).sum(2), axis=1)
        u = np.array([hashed_uniform_py(42, "seed", r, i) for i in ids])
        ok = d2 > 0
        if not ok.any():
            return None
        score = np.where(ok, -np.log(u) / np.where(ok, d2, 1), np.inf)
        chosen.append(np.lexsort((ids, score))[0])
    return chosen


def test_kmeans_seed_and_fit_match_numpy(spark, sf001, standardized, classes):
    seeds = {(r["dataset"], r["cluster"]): r["specimen_id"]
             for r in kmeans_jobs.kmeans_seed(spark, sf001).collect()}
    fit = {(r["dataset"], r["cluster"]): r for r in kmeans_jobs.kmeans_fit(spark, sf001).collect()}
    for g, (ids, X, _, _) in standardized.items():
        k = classes[g]
        chosen = _np_seeds(ids, X, k)
        if chosen is None:
            assert not any(key[0] == g for key in seeds)
            continue
        assert [seeds[(g, c)] for c in range(k)] == [int(ids[i]) for i in chosen]
        C = X[chosen].copy()
        rounds = 0
        for rounds in range(1, 101):
            cl = ((X[:, None, :] - C[None]) ** 2).sum(2).argmin(1)
            new = np.array([X[cl == c].mean(0) if (cl == c).any() else C[c] for c in range(k)])
            move = np.abs(new - C).max()
            C = new
            if move < 1e-4:
                break
        assert fit[(g, 0)]["rounds"] == rounds
        got = np.array([fit[(g, c)]["centroid"] for c in range(k)])
        assert np.allclose(got, C, atol=1e-9)


def test_network_step_matches_numpy(spark, sf001, standardized, classes):
    got = {}
    for r in mlp_jobs.mlp_gradient_step(spark, sf001).collect():
        got.setdefault(r["dataset"], {})[(r["param"], r["i"], r["j"])] = r["value"]
    for g, (_, X, y, _) in standardized.items():
        net = mlp.init_net(X.shape[1], 8, classes[g], 42)
        h = np.maximum(0, X @ net.W1)
        o = np.maximum(0, h @ net.W2)
        e = (o - np.eye(classes[g])[y]) / len(X)
        gp = (e @ net.W2.T) * (h > 0)
        W1 = net.W1 - 0.1 * X.T @ gp
        W2 = net.W2 - 0.1 * h.T @ e
        assert got[g][("W1", 1, 3)] == pytest.approx(W1[1, 3], abs=1e-10)
        assert got[g][("W2", 2, 1)] == pytest.approx(W2[2, 1], abs=1e-10)
        assert got[g][("b2", 0, 0)] == pytest.approx(-0.1 * e.sum(0)[0], abs=1e-10)


def test_training_history_matches_numpy(spark, sf001, standardized, classes):
    hist = {(r["dataset"], r["epoch"], r["split"]): r
            for r in mlp_jobs.training_history(spark, sf001).collect()}
    g = "petal_survey"
    _, X, y, split = standardized[g]
    net = mlp.init_net(X.shape[1], 8, classes[g], 42)
    W1, b1, W2, b2 = net.W1, net.b1, net.W2, net.b2
    tr = split == "train"
    for epoch in range(1, 101):
        h = np.maximum(0, X[tr] @ W1 + b1)
        o = np.maximum(0, h @ W2 + b2)
        e = (o - np.eye(classes[g])[y[tr]]) / tr.sum()
        gp = (e @ W2.T) * (h > 0)
        W1, b1 = W1 - 0.1 * X[tr].T @ gp, b1 - 0.1 * gp.sum(0)
        W2, b2 = W2 - 0.1 * h.T @ e, b2 - 0.1 * e.sum(0)
        if epoch in (1, 50, 100):
            for name, mask in (("train", tr), ("test", ~tr)):
                o = np.maximum(0, np.maximum(0, X[mask] @ W1 + b1) @ W2 + b2)
                loss = np.mean(0.5 * ((o - np.eye(classes[g])[y[mask]]) ** 2).sum(1))
                acc = np.mean(o.argmax(1) == y[mask])
                assert hist[(g, epoch, name)]["loss"] == pytest.approx(loss, abs=1e-9)
                assert hist[(g, epoch, name)]["accuracy"] == pytest.approx(acc, abs=1e-12)


def test_svm_fit_matches_numpy(spark, sf001, standardized, classes):
    got = {(r["dataset"], r["class"], r["specimen_id"]): r["alpha"]
           for r in svm_jobs.svm_fit(spark, sf001).collect()}
    for g in ("petal_survey", "petal_morphology"):
        ids, X, y, split = standardized[g]
        tr = split == "train"
        Xt, yt, it = X[tr], y[tr], ids[tr]
        K = np.exp(-0.1 * ((Xt[:, None, :] - Xt[None]) ** 2).sum(2))
        Y = np.where(np.arange(classes[g])[None] == yt[:, None], 1.0, -1.0)
        eta = 1.0 / K.sum(1).max()
        a = np.zeros_like(Y)
        for _ in range(100):
            a = np.clip(a + eta * (1 - Y * (K @ (a * Y))), 0, 1)
        want = {(g, c, int(it[i])): a[i, c] for i, c in zip(*np.nonzero(a > 0))}
        mine = {k: v for k, v in got.items() if k[0] == g}
        assert mine.keys() == want.keys()
        assert all(mine[k] == pytest.approx(want[k], abs=1e-9) for k in want)


def _commonest_share(spark, sf001, dataset):
    split = specimens.train_test_split(spark, sf001).filter(
        (F.col("dataset") == dataset) & (F.col("split") == "test"))
    labels = [r["label"] for r in split.join(specimens.standardize(spark, sf001),
                                             ["specimen_id", "dataset"]).collect()]
    return max(labels.count(c) for c in set(labels)) / len(labels)


def test_flagship_beats_the_commonest_label_and_predictions_agree(spark, sf001):
    result = {r["dataset"]: r for r in ensemble_jobs.ensemble_train_evaluate(spark, sf001).collect()}
    share = _commonest_share(spark, sf001, "petal_survey")
    row = result["petal_survey"]
    for m in ("svm", "network", "kmeans", "ensemble"):
        assert row[f"{m}_accuracy"] > share
    preds = ensemble_jobs.ensemble_fit_predict(spark, sf001)
    acc = (preds.groupBy("dataset")
           .agg(F.avg((F.col("ensemble") == F.col("label")).cast("double")).alias("a")).collect())
    by = {r["dataset"]: r["a"] for r in acc}
    # The evaluation leaves out datasets with fewer distinct points than classes; predictions do not.
    assert set(result) <= set(by)
    for g, r in result.items():
        assert by[g] == pytest.approx(r["ensemble_accuracy"], abs=1e-12)


def test_quality_gate_flags(spark, sf001):
    rows = ensemble_jobs.quality_gate_floors(spark, sf001).collect()
    assert {r["model"] for r in rows} == {"svm", "network", "kmeans", "ensemble"}
    assert all(r["passed"] == (r["accuracy"] > r["floor"]) for r in rows)


def test_stream_scoring_equals_scoring_the_table(spark, sf001):
    streamed = {r["specimen_id"]: r["prediction"]
                for r in streaming.specimen_stream_scoring(spark, sf001).collect()}
    model = streaming.fit_scoring_model(spark, sf001)
    table = spark.read.parquet(f"{sf001}/specimens.parquet")
    at_once = {r["specimen_id"]: r["prediction"]
               for r in streaming.score_rows(table, specimen_inputs(spark, sf001), model).collect()}
    assert streamed == at_once and len(streamed) > 0


def test_saved_models_reproduce_the_predictions(spark, sf001, tmp_path):
    out = str(tmp_path / "fit")
    fitted = {r["specimen_id"]: r for r in ensemble_jobs.ensemble_fit_predict(spark, sf001, out).collect()}
    saved = {r["specimen_id"]: r for r in
             ensemble_jobs.model_scoring_from_saved(spark, sf001, f"{out}/models").collect()}
    split = {r["specimen_id"]: r for r in specimens.train_test_split(spark, sf001).collect()}
    modelled = {r["dataset"] for r in split.values() if r["split"] == "train"}
    # Datasets with fewer distinct points than classes are scored too.
    assert {i for i, r in split.items() if r["split"] == "test" and r["dataset"] in modelled} == set(fitted)
    assert {i for i, r in split.items() if r["dataset"] in modelled} <= set(saved)
    assert all(saved[i] == r for i, r in fitted.items())


def test_new_rows_are_all_scored_and_runs_add_up(spark, sf001, tmp_path):
    valid = specimen_inputs(spark, sf001).valid().where("measured_at IS NOT NULL")
    before = F.col("measured_at") < ensemble_jobs.SCORING_CUTOFF
    want = {r[0] for r in valid.where(~before).join(
        valid.where(before).select("dataset").distinct(), "dataset").select("specimen_id").collect()}
    runs = [sorted(ensemble_jobs.ensemble_score_new_rows(spark, sf001, str(tmp_path)).collect())
            for _ in range(2)]
    assert runs[0] == runs[1] and {r["specimen_id"] for r in runs[0]} == want
    assert spark.read.parquet(f"{tmp_path}/predictions").count() == 2 * len(want)
