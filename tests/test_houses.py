import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from lakeworks.operators import distributions as dist
from lakeworks.plans import houses as hs
from tests.oracle import assert_same


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def _frame(spark, root, cols, split, test_share, seed):
    df = hs._complete(hs._houses(spark, root), cols)
    df = df.withColumn("split", hs.split_column(seed, test_share, F.col("house_id")))
    rows = df.select("house_id", "split", *cols).collect()
    return rows


def test_split_matches_sql(spark, root):
    assert_same(hs.house_train_test_split(spark, root), root, hs.HOUSE_TRAIN_TEST_SPLIT_SQL)


def test_split_stable_under_repartition(spark, root):
    a = {r.house_id: r.split for r in hs.house_train_test_split(spark, root).collect()}
    b = {r.house_id: r.split for r in hs.house_train_test_split(spark, root).repartition(7).collect()}
    assert a == b and 0.15 < sum(v == "test" for v in a.values()) / len(a) < 0.25


def _ols_numpy(spark, root):
    rows = _frame(spark, root, ["Price", *hs.MODEL_FEATURES], None, 0.2, "42")
    train = [r for r in rows if r.split == "train"]
    X = np.array([[1.0] + [float(r[f]) for f in hs.MODEL_FEATURES] for r in train])
    y = np.array([float(r.Price) for r in train])
    beta, *_ = np.linalg.lstsq(X, y, rcond=None)
    e = y - X @ beta
    n, p = X.shape
    s2 = e @ e / (n - p)
    cov = s2 * np.linalg.inv(X.T @ X)
    return rows, train, X, y, beta, e, cov


def test_ols_against_numpy(spark, root):
    rows, train, X, y, beta, e, cov = _ols_numpy(spark, root)
    got = {r.term: r for r in hs.house_price_ols(spark, root).collect()}
    n, p = X.shape
    q = dist.t_quantile(0.975, n - p)
    for k, term in enumerate(["Intercept", *hs.MODEL_FEATURES]):
        se = math.sqrt(cov[k, k])
        assert math.isclose(got[term].coefficient, beta[k], rel_tol=1e-7, abs_tol=1e-6)
        assert math.isclose(got[term].std_error, se, rel_tol=1e-6)
        assert math.isclose(got[term].ci_upper, beta[k] + q * se, rel_tol=1e-6, abs_tol=1e-6)
    stats = hs.house_price_fit_statistics(spark, root).collect()[0]
    sse, sst = e @ e, ((y - y.mean()) ** 2).sum()
    assert stats.n == n and math.isclose(stats.r2, 1 - sse / sst, rel_tol=1e-9)
    ll = -n / 2 * (math.log(2 * math.pi) + math.log(sse / n) + 1)
    assert math.isclose(stats.aic, -2 * ll + 2 * p, rel_tol=1e-9)
    assert math.isclose(stats.selection_aic, stats.aic + 2, rel_tol=1e-9)
    diag = hs.house_price_diagnostics(spark, root).collect()[0]
    order = np.argsort([r.house_id for r in train])
    es = e[order]
    assert math.isclose(diag.durbin_watson, (np.diff(es) ** 2).sum() / (e @ e), rel_tol=1e-6)
    m2, m3 = ((e - e.mean()) ** 2).mean(), ((e - e.mean()) ** 3).mean()
    assert math.isclose(diag.skew, m3 / m2 ** 1.5, rel_tol=1e-6, abs_tol=1e-9)
    eig = np.linalg.eigvalsh(X.T @ X)
    assert math.isclose(diag.condition_number, math.sqrt(eig.max() / eig.min()), rel_tol=1e-4)


def test_predictions_and_metrics(spark, root):
    rows, train, X, y, beta, e, cov = _ols_numpy(spark, root)
    test = [r for r in rows if r.split == "test"]
    preds = {r.house_id: r for r in hs.price_predictions(spark, root).collect()}
    assert set(preds) == {r.house_id for r in test}
    errs = []
    for r in test:
        pred = beta[0] + sum(beta[k + 1] * float(r[f]) for k, f in enumerate(hs.MODEL_FEATURES))
        assert math.isclose(preds[r.house_id].predicted, pred, rel_tol=1e-7)
        errs.append(r.Price - pred)
    metrics = {r.split: r for r in hs.price_regression_metrics(spark, root).collect()}
    assert math.isclose(metrics["test"].mse, np.mean(np.square(errs)), rel_tol=1e-7)
    assert math.isclose(metrics["train"].mae, np.mean(np.abs(e)), rel_tol=1e-7)


def test_selection_against_brute_refits(spark, root):
    rows, train, X, y, *_ = _ols_numpy(spark, root)
    n = len(y)

    def aic(cols):
        idx = [0] + [1 + hs.MODEL_FEATURES.index(c) for c in cols]
        b, *_ = np.linalg.lstsq(X[:, idx], y, rcond=None)
        sse = ((y - X[:, idx] @ b) ** 2).sum()
        return n * math.log(sse / n) + n + n * math.log(2 * math.pi) + 2 * (len(cols) + 2)

    steps = hs.price_backward_elimination(spark, root).collect()
    for s in steps:
        cols = s.variables.split(",") if s.variables else []
        assert math.isclose(s.aic, aic(cols), rel_tol=1e-9)
    current = steps[-1].variables.split(",") if steps[-1].variables else []
    assert all(aic([c for c in current if c != d]) >= steps[-1].aic for d in current)
    stepwise = hs.price_stepwise_selection(spark, root).collect()
    assert stepwise[0].action == "start" and stepwise[0].variables == ""
    for s in stepwise:
        assert math.isclose(s.aic, aic(s.variables.split(",") if s.variables else []), rel_tol=1e-9)


def test_formula_fit(spark, root):
    target, terms = hs.parse_formula(" Price~ SquareFootage +NumBathrooms + SchoolRating + Garage ")
    assert target == "Price" and terms == ["SquareFootage", "NumBathrooms", "SchoolRating", "Garage"]
    rows = _frame(spark, root, [target, *terms], None, 0.2, "42")
    train = [r for r in rows if r.split == "train"]
    X = np.array([[1.0] + [float(r[t]) for t in terms] for r in train])
    beta, *_ = np.linalg.lstsq(X, np.array([r.Price for r in train]), rcond=None)
    got = [r.coefficient for r in hs.price_formula_fit(spark, root).collect()]
    assert np.allclose(got, beta, rtol=1e-7)


def test_logistic_against_numpy_newton(spark, root):
    rows = _frame(spark, root, ["IsLuxury", *hs.MODEL_FEATURES], None, 0.4, "1")
    train = [r for r in rows if r.split == "train" and r.IsLuxury in (0, 1)]
    X = np.array([[1.0] + [float(r[f]) for f in hs.MODEL_FEATURES] for r in train])
    y = np.array([float(r.IsLuxury) for r in train])
    b = np.zeros(X.shape[1])
    for _ in range(100):
        p = 1 / (1 + np.exp(-X @ b))
        h = X.T @ (X * (p * (1 - p))[:, None])
        step = np.linalg.solve(h, X.T @ (y - p))
        b += step
        if np.abs(step).max() < 1e-12:
            break
    p = 1 / (1 + np.exp(-X @ b))
    se = np.sqrt(np.diag(np.linalg.inv(X.T @ (X * (p * (1 - p))[:, None]))))
    got = {r.term: r for r in hs.luxury_logistic(spark, root).collect()}
    for k, term in enumerate(["Intercept", *hs.MODEL_FEATURES]):
        assert math.isclose(got[term].coefficient, b[k], rel_tol=1e-6, abs_tol=1e-8)
        assert math.isclose(got[term].std_error, se[k], rel_tol=1e-5)
    stats = hs.luxury_logit_fit_statistics(spark, root).collect()[0]
    ll = float((y * np.log(p) + (1 - y) * np.log(1 - p)).sum())
    assert stats.n == len(y) and math.isclose(stats.log_likelihood, ll, rel_tol=1e-8)
    cm = {(r.actual, r.predicted): r for r in hs.luxury_confusion_matrix(spark, root).collect()}
    assert set(cm) == {(0, 0), (0, 1), (1, 0), (1, 1)}
    test = [r for r in rows if r.split == "test" and r.IsLuxury in (0, 1)]
    assert sum(r.n for r in cm.values()) == len(test)


def test_logit_elimination_scores(spark, root):
    steps = hs.luxury_backward_elimination(spark, root).collect()
    assert steps[0].action == "start" and steps[0].variables == ",".join(hs.MODEL_FEATURES)
    assert all(a.aic > b.aic for a, b in zip(steps, steps[1:]))


def test_vif_against_numpy(spark, root):
    rows = _frame(spark, root, ["IsLuxury", *hs.MODEL_FEATURES], None, 0.4, "1")
    train = np.array([[float(r[f]) for f in hs.MODEL_FEATURES] for r in rows if r.split == "train" and r.IsLuxury in (0, 1)])
    corr = np.corrcoef(train, rowvar=False)
    expected = np.diag(np.linalg.inv(corr))
    got = {r.feature: r.vif for r in hs.feature_vif(spark, root).collect()}
    for f, v in zip(hs.MODEL_FEATURES, expected):
        assert math.isclose(got[f], v, rel_tol=1e-6)


def test_pca_against_numpy(spark, root):
    rows = hs._complete(hs.read_table(spark, root, "houses"), hs.PCA_FEATURES).select("house_id", *hs.PCA_FEATURES).collect()
    X = np.array([[float(r[f]) for f in hs.PCA_FEATURES] for r in rows])
    Z = (X - X.mean(0)) / X.std(0)
    values, vectors = np.linalg.eigh(np.corrcoef(X, rowvar=False))
    order = np.argsort(-values)
    values, vectors = values[order], vectors[:, order]
    ratios = [r.explained_ratio for r in sorted(hs.pca_variance(spark, root).collect())]
    assert np.allclose(ratios, values / values.sum(), rtol=1e-7)
    z = {r.house_id: r for r in hs.standardized_features(spark, root).collect()}
    first = rows[0].house_id
    assert np.allclose([z[first][f] for f in hs.PCA_FEATURES], Z[0], rtol=1e-7)
    scores = {r.house_id: r for r in hs.pca_scores(spark, root).collect()}
    for k in range(3):
        v = vectors[:, k] * np.sign(vectors[np.argmax(np.abs(vectors[:, k])), k])
        assert math.isclose(scores[first][f"PC{k + 1}"], float(Z[0] @ v), rel_tol=1e-6, abs_tol=1e-9)


def test_pca_regression_rows(spark, root):
    out = {r.name: r.value for r in hs.pca_price_regression(spark, root).collect()}
    assert set(out) == {"Intercept", "PC1", "PC2", "mse_train", "mse_test"}
    assert out["mse_train"] > 0 and out["mse_test"] > 0


def test_kmeans_validity(spark, root):
    scores = hs.pca_scores(spark, root)
    names = [f"PC{k}" for k in range(1, 13)]
    data = {r.house_id: np.array([r[n] for n in names]) for r in scores.collect()}
    labels = {r.house_id: r.cluster for r in hs.kmeans_clusters(spark, root).collect()}
    assert set(labels) == set(data) and set(labels.values()) == {0, 1}
    cents = {c: np.mean([data[h] for h in data if labels[h] == c], axis=0) for c in (0, 1)}
    for h, x in data.items():
        d = {c: ((x - m) ** 2).sum() for c, m in cents.items()}
        assert d[labels[h]] <= min(d.values()) + 1e-6
    elbow = {r.k: r.wcss for r in hs.kmeans_elbow(spark, root).collect()}
    X = np.array(list(data.values()))
    assert sorted(elbow) == list(range(1, 12))
    assert math.isclose(elbow[1], ((X - X.mean(0)) ** 2).sum(), rel_tol=1e-9)
    wcss2 = sum(((data[h] - cents[labels[h]]) ** 2).sum() for h in data)
    assert math.isclose(elbow[2], wcss2, rel_tol=1e-2)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_standardized_features_match_sql(spark, scale):
    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_same(hs.standardized_features(spark, root), root, hs.STANDARDIZED_FEATURES_SQL)


def test_logit_outputs_against_numpy(spark, root):
    rows = _frame(spark, root, ["IsLuxury", *hs.MODEL_FEATURES], None, 0.4, "1")
    train = [r for r in rows if r.split == "train" and r.IsLuxury in (0, 1)]
    X = np.array([[1.0] + [float(r[f]) for f in hs.MODEL_FEATURES] for r in train])
    y = np.array([float(r.IsLuxury) for r in train])
    b = np.zeros(X.shape[1])
    for _ in range(100):
        p = 1 / (1 + np.exp(-X @ b))
        step = np.linalg.solve(X.T @ (X * (p * (1 - p))[:, None]), X.T @ (y - p))
        b += step
        if np.abs(step).max() < 1e-12:
            break
    p = 1 / (1 + np.exp(-X @ b))
    ll = float((y * np.log(p) + (1 - y) * np.log(1 - p)).sum())
    rate = y.mean()
    ll0 = len(y) * (rate * math.log(rate) + (1 - rate) * math.log(1 - rate))
    stats = hs.luxury_logit_fit_statistics(spark, root).collect()[0]
    assert math.isclose(stats.null_log_likelihood, ll0, rel_tol=1e-10)
    assert math.isclose(stats.pseudo_r2, 1 - ll / ll0, rel_tol=1e-7)
    assert math.isclose(stats.llr, 2 * (ll - ll0), rel_tol=1e-7)
    assert math.isclose(stats.aic, -2 * ll + 2 * X.shape[1], rel_tol=1e-9)
    test = {r.house_id: r for r in rows if r.split == "test" and r.IsLuxury in (0, 1)}
    got = {r.house_id: r for r in hs.luxury_predict_proba(spark, root).collect()}
    assert set(got) == set(test)
    cells = {}
    for hid, r in got.items():
        x = np.array([1.0] + [float(test[hid][f]) for f in hs.MODEL_FEATURES])
        p1 = 1 / (1 + math.exp(-(x @ b)))
        assert math.isclose(r.p1, p1, rel_tol=1e-6, abs_tol=1e-9) and math.isclose(r.p0 + r.p1, 1.0)
        if abs(p1 - 0.5) > 1e-6:
            assert r.predicted == (1 if p1 > 0.5 else 0)
        cells[(r.actual, r.predicted)] = cells.get((r.actual, r.predicted), 0) + 1
    matrix = {(r.actual, r.predicted): r for r in hs.luxury_confusion_matrix(spark, root).collect()}
    for key, r in matrix.items():
        assert r.n == cells.get(key, 0)
        assert math.isclose(r.accuracy, (cells.get((0, 0), 0) + cells.get((1, 1), 0)) / len(got))


def test_pca_regression_against_numpy(spark, root):
    rows = hs._complete(hs.read_table(spark, root, "houses"), [*hs.PCA_FEATURES, "Price"])
    rows = rows.withColumn("split", hs.split_column("42", 0.4, F.col("house_id"))).collect()
    X = np.array([[float(r[f]) for f in hs.PCA_FEATURES] for r in rows])
    y = np.array([r.Price for r in rows])
    test = np.array([r.split == "test" for r in rows])
    mu, sd = X[~test].mean(0), X[~test].std(0)
    values, vectors = np.linalg.eigh(np.corrcoef(X[~test], rowvar=False))
    order = np.argsort(-values)
    vectors = vectors[:, order]
    for k in range(2):
        if vectors[np.argmax(np.abs(vectors[:, k])), k] < 0:
            vectors[:, k] = -vectors[:, k]
    pcs = ((X - mu) / sd) @ vectors[:, :2]
    D = np.column_stack([np.ones(len(y)), pcs])
    beta, *_ = np.linalg.lstsq(D[~test], y[~test], rcond=None)
    got = {r.name: r.value for r in hs.pca_price_regression(spark, root).collect()}
    assert np.allclose([got["Intercept"], got["PC1"], got["PC2"]], beta, rtol=1e-7)
    e = y - D @ beta
    assert math.isclose(got["mse_train"], float(np.mean(e[~test] ** 2)), rel_tol=1e-7)
    assert math.isclose(got["mse_test"], float(np.mean(e[test] ** 2)), rel_tol=1e-7)


def _kmeans_pp_numpy(X, k, seed):
    rng = np.random.default_rng(seed)
    centers = [X[rng.integers(len(X))]]
    for _ in range(1, k):
        d2 = np.min(((X[:, None, :] - np.array(centers)[None]) ** 2).sum(2), axis=1)
        centers.append(X[rng.choice(len(X), p=d2 / d2.sum())])
    c = np.array(centers)
    for _ in range(500):
        labels = ((X[:, None, :] - c[None]) ** 2).sum(2).argmin(1)
        new = np.array([X[labels == j].mean(0) if np.any(labels == j) else c[j] for j in range(k)])
        if np.allclose(new, c, rtol=0, atol=1e-12):
            break
        c = new
    return float(((X - c[labels]) ** 2).sum())


def test_elbow_within_one_percent_of_ten_seeded_runs(spark, root):
    scores = hs.pca_scores(spark, root).collect()
    X = np.array([[r[f"PC{k}"] for k in range(1, 13)] for r in scores])
    elbow = {r.k: r.wcss for r in hs.kmeans_elbow(spark, root).collect()}
    for k in (2, 3, 5, 8, 11):
        best = min(_kmeans_pp_numpy(X, k, seed) for seed in range(10))
        assert elbow[k] <= best * 1.01, (k, elbow[k], best)


def test_ordered_difference_sum_across_buckets(spark):
    from lakeworks.operators.regression import ordered_square_diff_sum

    rng = np.random.default_rng(4)
    keys = rng.permutation(np.arange(0, 3000, 3))[:500]
    values = rng.normal(size=len(keys))
    df = spark.createDataFrame([(int(k), float(v)) for k, v in zip(keys, values)], "k long, v double")
    ordered = values[np.argsort(keys)]
    brute = float((np.diff(ordered) ** 2).sum())
    for per_bucket in (7, 50, 1_000_000):
        got = ordered_square_diff_sum(df, "k", F.col("v"), rows_per_bucket=per_bucket)
        assert math.isclose(got, brute, rel_tol=1e-12)


def test_kmeans_same_under_repartitioning(spark):
    from lakeworks.operators.clustering import fit_many

    rng = np.random.default_rng(8)
    pts = np.vstack([rng.normal(0, 1, size=(150, 3)), rng.normal(6, 1, size=(150, 3))])
    df = spark.createDataFrame([tuple(map(float, p)) for p in pts], "a double, b double, c double")
    one = fit_many(df.coalesce(1), ["a", "b", "c"], [2, 3], seeds=(1, 2))
    many = fit_many(df.repartition(5), ["a", "b", "c"], [2, 3], seeds=(1, 2))
    for m in one:
        assert np.allclose(one[m].centers, many[m].centers, rtol=1e-9, atol=1e-9)
        assert math.isclose(one[m].cost, many[m].cost, rel_tol=1e-9)
    # two well separated blobs: k = 2 finds them
    assert one[(2, 1)].cost < 0.2 * float(((pts - pts.mean(0)) ** 2).sum())


def test_moments_and_newton_same_under_repartitioning(spark):
    from lakeworks.operators.logistic import fit_logit_many
    from lakeworks.operators.moments import moments

    rng = np.random.default_rng(9)
    x = rng.normal(size=(400, 2))
    y = (x @ np.array([1.5, -1.0]) + rng.normal(size=400) > 0).astype(float)
    df = spark.createDataFrame([(float(a), float(b), float(c)) for (a, b), c in zip(x, y)], "a double, b double, y double")
    m1, m5 = moments(df.coalesce(1), ["a", "b", "y"]), moments(df.repartition(5), ["a", "b", "y"])
    assert m1.n == m5.n == 400 and np.allclose(m1.cov, m5.cov, rtol=1e-12) and np.allclose(m1.cov, np.cov(np.column_stack([x, y]), rowvar=False, bias=True))
    f1 = fit_logit_many(df.coalesce(1), "y", [["a", "b"], ["a"]])
    f5 = fit_logit_many(df.repartition(5), "y", [["a", "b"], ["a"]])
    for a, b in zip(f1, f5):
        assert np.allclose(a.coef, b.coef, rtol=1e-9) and math.isclose(a.log_likelihood, b.log_likelihood, rel_tol=1e-12)


def test_summary_stands_for_all_rows(spark):
    from lakeworks.operators.clustering import fit_many, weighted_summary

    draw = np.random.default_rng(2)
    far = draw.normal(50, 1, (40, 2))  # a small group far from the rest, and one value on a third of the rows
    x = np.vstack((draw.normal(0, 1, (12_000, 2)), far, np.full((6_000, 2), 7.0)))
    df = spark.createDataFrame([tuple(map(float, row)) for row in x], "a double, b double").repartition(6)
    points, weights = weighted_summary(df, ["a", "b"], 2_000)
    assert len(points) < 2_500 and math.isclose(weights.sum(), len(x), rel_tol=0.1)
    assert (points[:, 0] > 30).sum() >= 20
    whole, ones = weighted_summary(df, ["a", "b"], 40_000)
    assert len(whole) == len(x) and (ones == 1).all()
    best = min(fit_many(df, ["a", "b"], [3], (1, 2, 3)).values(), key=lambda m: m.cost)
    assert sorted(best.centers[:, 0].round().tolist()) == [0, 7, 50]
    assert not weighted_summary(df.where("false"), ["a", "b"])[1].size


def test_cluster_sums_against_plain_search():
    from lakeworks.operators.clustering import cluster_sums

    rng = np.random.default_rng(3)
    x, centers = rng.normal(size=(500, 4)), rng.normal(size=(5, 4))
    centers[3] = centers[1]  # of equal centres the first one gets the rows
    apart = ((x[:, None] - centers) ** 2).sum(axis=2)
    apart[:, 3] = np.inf
    near = apart.argmin(axis=1)
    expected = [[(near == c).sum(), apart[near == c, c].sum(), *x[near == c].sum(axis=0)] for c in range(5)]
    one, all_rows = cluster_sums(x, [centers, np.zeros((1, 4))])
    assert np.allclose(one, expected)
    assert np.allclose(all_rows, [[500, (x * x).sum(), *x.sum(axis=0)]])
