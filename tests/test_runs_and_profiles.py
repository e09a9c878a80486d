"""Lasting run logs, stored models, column profiles and per-run reports, on small known rows."""

import math
import os
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from tickframe.operators.ordered import value_blocks
from tickframe.plans import jobs, linear, quality, validation
from tickframe.schema import FEATURES, RUN_LOG_COLUMNS
from tickframe.sources.manifest import feature_manifest


def test_equal_values_are_spread_over_blocks_in_order(spark):
    rows = spark.range(4000).select(F.lit("run").alias("run_id"), F.lit(0.0).alias("p"), F.col("id").alias("seq"))
    blocks = value_blocks(rows, ["run_id"], ["p", "seq"]).groupBy("_vb").agg(
        F.count("*").alias("n"), F.min("seq").alias("a"), F.max("seq").alias("b")).orderBy("_vb").collect()
    assert len(blocks) > 1 and max(r.n for r in blocks) < 2000
    assert all(x.b < y.a for x, y in zip(blocks, blocks[1:]))


def test_profile_and_flags_of_odd_columns(spark):
    nan, inf = math.nan, math.inf
    df = spark.createDataFrame(
        [(1, 0.0, nan, "a", 5, None), (2, 0.0, nan, "a", 5, None), (2**62 + 1, 0.0, 1.0, None, 5, None), (2**62, 3.0, inf, "b", 5, None)],
        "k long, z double, x double, s string, c int, e double")
    got = {r.column: r for r in quality.column_profile(df).collect()}
    assert [got[c].n_distinct for c in "kzxsce"] == [4, 2, 3, 2, 1, 0]
    assert (got["s"].n_null, got["s"].null_share, got["z"].n_zero, got["z"].mean) == (1, 0.25, 3, 0.75)
    flags = {r.column: (r.has_null, r.mostly_zero, r.constant, r.has_inf, r.flagged) for r in quality.quality_flags(df).collect()}
    assert flags == {"k": (False,) * 5, "z": (False,) * 5, "x": (True, False, False, True, True),
                     "s": (True, False, False, False, True), "c": (False, False, True, False, True),
                     "e": (True, False, True, False, True)}


def test_schema_report_and_manifest(spark):
    rows = quality.schema_report(spark.createDataFrame([], "bid_px_0 double, ts_ns long")).collect()
    assert [tuple(r) for r in rows] == [("bid_px_0", "double", 1, False), ("ts_ns", "bigint", 2, False)]
    manifest = feature_manifest(spark).first()
    assert manifest.features == list(FEATURES) and manifest.n_features == 30
    assert set(manifest.descriptions) == set(FEATURES)


def _pandas(df):
    return pd.DataFrame([r.asDict() for r in df.collect()])


def test_linear_jobs_match_numpy(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    rows = _pandas(jobs.feature_table_job(spark, root)).sort_values(["instrument_id", "ts_ns", "seq"])

    def fit(train, label):
        x = train[list(FEATURES)].to_numpy()
        scale = np.where(x.std(0) == 0, 1, x.std(0))
        z, y = (x - x.mean(0)) / scale, train[label].to_numpy()
        w = np.linalg.solve(z.T @ z + np.eye(z.shape[1]), z.T @ (y - y.mean()))
        return lambda d: y.mean() + (d[list(FEATURES)].to_numpy() - x.mean(0)) / scale @ w

    def r2(y, p):
        sse, sst = ((y - p) ** 2).sum(), ((y - y.mean()) ** 2).sum()
        return 1 - sse / sst if sst else float(sse == 0)

    got = {(r.instrument_id, r.label): r for r in jobs.horizon_sweep_job(spark, root).collect()}
    for i, d in rows.groupby("instrument_id"):
        cut = int(len(d) * 0.8)
        for label in ("return_50ms", "return_500ms"):
            if cut < 2 or cut == len(d):
                continue
            model, r = fit(d[:cut], label), got[i, label]
            assert (r.n_train, r.n_test) == (cut, len(d) - cut)
            assert math.isclose(r.train_r2, r2(d[label][:cut], model(d[:cut])), rel_tol=1e-5, abs_tol=1e-6)
            assert math.isclose(r.test_r2, r2(d[label][cut:], model(d[cut:])), rel_tol=1e-4, abs_tol=1e-5)
    for r in jobs.model_roundtrip_job(spark, root).collect():
        assert r.p_before == r.p_after


def test_importance_breaks_ties_by_feature_order(spark):
    rows = [(1, "intercept", 9.0)] + [(1, f, -2.0 if f == FEATURES[7] else 1.0) for f in FEATURES]
    got = linear.importance(spark.createDataFrame(rows, "instrument_id long, term string, coefficient double"))
    assert [r.feature for r in got.orderBy("rank").collect()] == [FEATURES[7], *FEATURES[:7], *FEATURES[8:10]]


def test_reports_of_scored_runs_match_pandas(spark):
    rng = np.random.default_rng(8)
    d = pd.DataFrame({"run_id": [1] * 300 + [2] * 40, "instrument_id": 1, "seq": np.arange(340),
                      "ts_ns": np.arange(340) * 3_600_000_000_000, "p": rng.normal(size=340).round(1) * 1e-4})
    d["y"] = d.p * 0.5 + rng.normal(size=340) * 1e-4
    scored = spark.createDataFrame(d)
    qq, report = _pandas(validation.residual_qq(scored)), {r.run_id: r for r in validation.signal_report(scored).collect()}
    for run, g in d.groupby("run_id"):
        n, mine = len(g), qq[qq.run_id == run].sort_values("i")
        m = (np.arange(1, n + 1) - 0.3175) / (n + 0.365)
        m[-1] = 0.5 ** (1 / n)
        m[0] = 1 - m[-1]
        t, e = [NormalDist().inv_cdf(x) for x in m], np.sort((g.y - g.p) * 1e4)
        assert np.allclose(mine.residual_bps, e) and np.allclose(mine.theoretical, t, atol=1e-8)
        assert np.allclose([mine.slope.iloc[0], mine.intercept.iloc[0]], np.polyfit(t, e, 1))
        assert math.isclose(report[run].ic, g.y.rank().corr(g.p.rank()), rel_tol=1e-9)
        assert math.isclose(report[run].r2, 1 - ((g.y - g.p) ** 2).sum() / ((g.y - g.y.mean()) ** 2).sum(), rel_tol=1e-9)


def test_logs_keep_every_run(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    log, scores = (spark.read.parquet(f"{root}/{t}.parquet") for t in ("run_log", "signal_scores"))
    text = lambda df: sorted(str(tuple(r)) for r in df.select(*RUN_LOG_COLUMNS).collect())
    assert text(jobs.run_log_roundtrip_job(spark, root)) == text(log)
    assert jobs.concat_results_job(spark, root).count() == log.count() + scores.select("run_id").distinct().count()
