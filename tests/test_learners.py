"""The distributed learners against direct NumPy versions of the same rules,
on small tables built here (two groups of different shapes)."""

import numpy as np
import pytest

from tabvote.functions import hashed_uniform_py
from tabvote.operators import kmeans, landmarks, mlp, svm
from tabvote.plans import svm_jobs

RNG = np.random.default_rng(7)


def _group(n, d, c, shift):
    y = RNG.integers(0, c, n)
    X = RNG.normal(size=(n, d)) * 0.6
    X[np.arange(n), y % d] += shift
    return X, y


@pytest.fixture(scope="module")
def table(spark):
    data = {"a": _group(60, 3, 3, 2.0), "b": _group(45, 5, 2, 1.5)}
    rows, sid = [], 0
    for g, (X, y) in data.items():
        for x, lab in zip(X, y):
            rows.append((sid, g, [float(v) for v in x], int(lab)))
            sid += 1
    df = spark.createDataFrame(rows, "specimen_id long, dataset string, features array<double>, "
                                     "label int").repartition(3)
    return df.cache(), data


def _np_mlp(X, y, net, epochs, lr):
    W1, b1, W2, b2 = net.W1.copy(), net.b1.copy(), net.W2.copy(), net.b2.copy()
    n = len(X)
    for _ in range(epochs):
        h = np.maximum(0, X @ W1 + b1)
        o = np.maximum(0, h @ W2 + b2)
        onehot = np.eye(W2.shape[1])[y]
        e = (o - onehot) / n
        g = (e @ W2.T) * (h > 0)
        W2, b2 = W2 - lr * h.T @ e, b2 - lr * e.sum(0)
        W1, b1 = W1 - lr * X.T @ g, b1 - lr * g.sum(0)
    return W1, b1, W2, b2


def test_network_matches_numpy(table):
    df, data = table
    nets0 = {g: mlp.init_net(X.shape[1], 8, int(y.max()) + 1, 42) for g, (X, y) in data.items()}
    fitted, _ = mlp.fit(df, nets0, epochs=5, lr=0.1)
    for g, (X, y) in data.items():
        want = _np_mlp(X, y, nets0[g], 5, 0.1)
        got = (fitted[g].W1, fitted[g].b1, fitted[g].W2, fitted[g].b2)
        for a, b in zip(got, want):
            assert np.allclose(a, b, atol=1e-10)


def test_initial_weights_follow_the_hash():
    net = mlp.init_net(4, 8, 3, 42)
    assert net.W1[1, 2] == pytest.approx((2 * hashed_uniform_py(42, "w1", 1, 2) - 1) * np.sqrt(0.5))
    assert net.W2[3, 1] == pytest.approx((2 * hashed_uniform_py(42, "w2", 3, 1) - 1) * 0.5)


def test_exact_svm_matches_numpy(table):
    df, data = table
    classes = {g: int(y.max()) + 1 for g, (_, y) in data.items()}
    sets, alphas, _ = svm.fit_exact(df, classes, 0.1, 1.0, rounds=4)
    for g, ts in sets.items():
        X, y = data[g]
        ids = ts.ids - ts.ids.min()
        K = svm.kernel_block(X, X, 0.1)
        Y = svm.signs(y, classes[g])
        eta = 1.0 / K.sum(axis=1).max()
        a = np.zeros_like(Y)
        for _ in range(4):
            a = np.clip(a + eta * (1 - Y * (K @ (a * Y))), 0, 1.0)
        assert np.allclose(alphas[g], a[ids], atol=1e-10)


def test_kmeans_cost_never_rises_and_matches_numpy(table):
    df, data = table
    k_of = {"a": 3, "b": 2}
    model = kmeans.fit(df, k_of, 5, max_iter=20, tol=1e-9)
    for g in k_of:
        costs = [c for gg, _, _, c in model.trace if gg == g]
        assert all(b <= a + 1e-9 for a, b in zip(costs, costs[1:]))
    seeds = kmeans.seed(df, k_of, 5)
    for g, (X, _) in data.items():
        C = np.array([c for _, c in seeds[g]])
        for _ in range(model.rounds[g]):
            d2 = ((X[:, None, :] - C[None]) ** 2).sum(2)
            cl = d2.argmin(1)
            C = np.array([X[cl == k].mean(0) if (cl == k).any() else C[k] for k in range(len(C))])
        assert np.allclose(model.centroids[g], C, atol=1e-9)


def test_results_do_not_depend_on_partitioning(table):
    df, data = table
    nets0 = {g: mlp.init_net(X.shape[1], 8, int(y.max()) + 1, 42) for g, (X, y) in data.items()}
    one, _ = mlp.fit(df.coalesce(1), nets0, epochs=3, lr=0.1)
    seven, _ = mlp.fit(df.repartition(7), nets0, epochs=3, lr=0.1)
    for g in data:
        assert np.allclose(one[g].W1, seven[g].W1, atol=1e-12)


def test_groups_above_the_bound_are_fitted_on_a_part(table):
    df, data = table
    classes = {g: int(y.max()) + 1 for g, (_, y) in data.items()}
    model = svm.support_model(*svm.fit_exact(df, classes, max_fit_rows=50))
    assert 0 < len(model.support["a"][0]) <= 50
    pred = {r["specimen_id"]: r["prediction"] for r in svm.decisions(df, model).collect()}
    labels = {r["specimen_id"]: r["label"] for r in df.collect()}
    assert np.mean([pred[i] == labels[i] for i in labels]) > 0.8


def test_landmark_map_reproduces_the_kernel_on_landmarks():
    L = RNG.normal(size=(20, 3))
    m = landmarks.landmark_map(L, 0.1)
    phi = m.features(L)
    assert np.allclose(phi @ phi.T, svm.kernel_block(L, L, 0.1), atol=1e-6)


def test_class_decisions_are_exact_where_two_are_close():
    rng = np.random.default_rng(3)
    S, W = rng.normal(size=(700, 5)), rng.normal(size=(700, 3))
    W[:, 2] = W[:, 1] * (1 + 1e-12)            # two classes that single precision cannot tell apart
    X = np.vstack([rng.normal(size=(600, 5)), rng.normal(size=(20, 5)) * 60])   # the last rows are far from all others
    direct = np.exp(-0.1 * ((X[:, None] - S[None]) ** 2).sum(axis=2)) @ W
    clear = np.abs(np.diff(np.sort(direct, axis=1)[:, -2:], axis=1))[:, 0] > 1e-13 * np.abs(direct).max(axis=1)
    found = svm.Decider(S, W, 0.1)(X)
    near = clear[:600]
    assert near.mean() > 0.9 and (found[:600] == direct.argmax(axis=1)[:600])[near].all()


def test_a_kernel_that_fits_is_computed_once_for_all_rounds(monkeypatch):
    rng, made = np.random.default_rng(4), []
    X, Y = rng.normal(size=(2000, 3)), svm.signs(rng.integers(0, 2, 2000), 2)
    whole = svm.dual_weights(X, Y, 0.1, 1.0, 6)
    exp = np.exp
    monkeypatch.setattr(svm, "KERNEL_BYTES", 8 * 2000 * 1200)   # over half of the symmetric kernel
    monkeypatch.setattr(svm.np, "exp", lambda k, *a, **b: made.append(k.size) or exp(k, *a, **b))
    assert np.allclose(svm.dual_weights(X, Y, 0.1, 1.0, 6), whole)
    assert sum(made) < 2000 * 2000
    made.clear()
    monkeypatch.setattr(svm, "KERNEL_BYTES", 8 * 2000 * 300)
    assert np.allclose(svm.dual_weights(X, Y, 0.1, 1.0, 6), whole) and sum(made) > 2000 * 2000
