import math
import statistics

import numpy as np
from pyspark.sql import functions as F

from tickframe.functions.normal import norm_ppf
from tickframe.plans import linear, validation
from tickframe.schema import FEATURES


def _scores(spark, ys, ps, day_ns=0):
    rows = [(1, 1, day_ns + i, i, "test", float(y), float(p)) for i, (y, p) in enumerate(zip(ys, ps))]
    return spark.createDataFrame(rows, "run_id bigint, instrument_id bigint, ts_ns bigint, seq bigint, "
                                       "split string, y double, p double")


def test_information_coefficient_average_ranks(spark):
    df = _scores(spark, [0, 0, 1, 2], [1, 2, 3, 4])
    ic = validation.information_coefficient(df).first().ic
    assert math.isclose(ic, math.sqrt(0.9), rel_tol=1e-12)


def test_regression_metrics_example(spark):
    r = validation.regression_metrics(_scores(spark, [1, 2, 3], [2, 4, 6])).first()
    assert math.isclose(r.r2, -6.0) and math.isclose(r.correlation, 1.0)


def test_direction_and_threshold_examples(spark):
    d = validation.direction_accuracy(_scores(spark, [0, 0.4e-4, 1e-4, -1e-4], [1, 1, 1, 1])).first()
    assert math.isclose(d.acc_all, 0.5) and math.isclose(d.acc_nonzero, 2 / 3)
    dz = validation.dead_zone_accuracy(_scores(spark, [0, 0.4e-4, 1e-4, -1e-4], [1, 1, 1, 1])).first()
    assert math.isclose(dz.acc_all, 0.5)
    t = validation.threshold_pnl(_scores(spark, [2e-4, 1e-4, 9e-4], [3e-4, -3e-4, 2e-4])).first()
    assert t.n_trades == 2 and math.isclose(t.win_rate, 0.5) and math.isclose(t.std_pnl_bps, 1.5)


def test_constant_inputs_give_null_correlation(spark):
    r = validation.regression_metrics(_scores(spark, [1, 1, 1], [1, 2, 3])).first()
    assert r.correlation is None and r.r2 == 0.0


def test_normal_quantile_matches_reference_implementation(spark):
    ps = [1e-12, 1e-5, 0.01, 0.2, 0.5, 0.7, 0.975, 0.99999, 1 - 1e-12]
    df = spark.createDataFrame([(p,) for p in ps], "p double")
    got = [r.q for r in df.select(norm_ppf(F.col("p")).alias("q")).collect()]
    for p, q in zip(ps, got):
        assert math.isclose(q, statistics.NormalDist().inv_cdf(p), rel_tol=1e-12, abs_tol=1e-12)


def _planted(spark, n=400, seed=3):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, len(FEATURES)))
    x[:, 5] = 2.0  # a constant column
    y = 1e-4 * x[:, 2] + 1e-6 * rng.normal(size=n)
    rows = [(1, *map(float, r), float(t)) for r, t in zip(x, y)]
    schema = "instrument_id bigint, " + ", ".join(f"{f} double" for f in FEATURES) + ", return_200ms double"
    return spark.createDataFrame(rows, schema), x, y


def test_ols_matches_numpy_and_ranks_planted_feature(spark):
    df, x, y = _planted(spark)
    fit = {r.model: {"intercept": r["_b0"], "w": [r[f"_w_{f}"] for f in FEATURES]}
           for r in linear.fit_linear(df, ["instrument_id"], ("ols", "ridge", "lasso")).collect()}
    mu, sd = x.mean(0), x.std(0)
    z = (x - mu) / np.where(sd == 0, 1, sd)
    want, *_ = np.linalg.lstsq(np.c_[np.ones(len(y)), z], y, rcond=None)
    assert np.allclose(fit["ols"]["w"], want[1:], rtol=1e-6, atol=1e-12)
    assert math.isclose(fit["ols"]["intercept"], want[0], rel_tol=1e-9)
    zc = z - z.mean(0)
    ridge = np.linalg.solve(zc.T @ zc + np.eye(z.shape[1]), zc.T @ (y - y.mean()))
    assert np.allclose(fit["ridge"]["w"], ridge, rtol=1e-6, atol=1e-12)
    assert int(np.argmax(np.abs(fit["ols"]["w"]))) == 2
    assert int(np.argmax(np.abs(fit["lasso"]["w"]))) == 2


def test_lasso_optimal_when_rows_are_fewer_than_features():
    rng = np.random.default_rng(7)
    n, p = 12, len(FEATURES)
    z = rng.normal(size=(n, p))
    z = (z - z.mean(0)) / z.std(0)
    y = 1e-4 * z[:, 0] + 1e-5 * rng.normal(size=n)
    g, c = z.T @ z, z.T @ (y - y.mean())
    syy = float(((y - y.mean()) ** 2).sum())
    alpha = 1e-6
    w = linear.solve_lasso(g, c, syy, n, alpha)
    grad = c - g @ w
    lam = n * alpha
    on = w != 0
    assert np.allclose(grad[on], lam * np.sign(w[on]), rtol=1e-6, atol=1e-12)
    assert np.all(np.abs(grad[~on]) <= lam * (1 + 1e-6))


def test_avg_rank_in_group_matches_pandas_average_ranks(spark):
    import pandas as pd

    from tickframe.functions.stats import avg_rank_in_group

    vals = {1: [3.0, 1.0, 3.0, None, 2.0, 3.0, None], 2: [0.0, 0.0, 0.0, -1.0], 3: [5.0]}
    rows = [(g, v) for g, vs in vals.items() for v in vs]
    df = spark.createDataFrame(rows, "g bigint, v double")
    got = df.select("g", "v", avg_rank_in_group(["g"], "v").alias("r")).toPandas()
    pdf = pd.DataFrame(rows, columns=["g", "v"])
    pdf["r"] = pdf.groupby("g")["v"].rank(method="average", na_option="top")
    key = ["g", "v", "r"]
    got = got.sort_values(key, na_position="first").reset_index(drop=True)
    want = pdf.sort_values(key, na_position="first").reset_index(drop=True)
    assert np.allclose(got["r"].to_numpy(float), want["r"].to_numpy(float))
