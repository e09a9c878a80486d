"""Reports from cross products against plain NumPy on the same rows, and stored models."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickframe.operators import splits
from tickframe.plans import linear, quality, validation
from tickframe.schema import FEATURE_GROUPS, FEATURES, LABELS
from tickframe.sources.manifest import feature_manifest


@pytest.fixture(scope="module")
def rows(spark):
    rng = np.random.default_rng(5)
    n, p = 260, len(FEATURES)
    x = rng.normal(size=(n, p)) + 1000.0
    x[:, 4] = 7.0                      # constant
    x[:, 9] = x[:, 2] + 0.01 * x[:, 9]  # nearly a copy
    y = rng.normal(size=(n, 4)) * 1e-4 + 1e-4 * x[:, [2]] - 2e-4 * x[:, [20]]
    y[:, 3] = -y[:, 2]
    data = [(1 if i < 200 else 2, i, 10 * i, *map(float, a), *map(float, b)) for i, (a, b) in enumerate(zip(x, y))]
    names = ", ".join(f"{c} double" for c in [*FEATURES, *LABELS])
    return spark.createDataFrame(data, f"instrument_id long, seq long, ts_ns long, {names}"), x[:200], y[:200]


def ridge_r2(x, y, train, test, alpha=1.0):
    mu, sd = x[train].mean(0), x[train].std(0)
    z = (x - mu) / np.where(sd == 0, 1, sd)
    w = np.linalg.lstsq(z[train].T @ z[train] + alpha * np.eye(x.shape[1]), z[train].T @ (y[train] - y[train].mean()), rcond=None)[0]
    e = y[test] - y[train].mean() - z[test] @ w
    return 1 - (e @ e) / ((y[test] - y[test].mean()) ** 2).sum()


def test_ablation_equals_refitting_without_the_features(rows):
    df, x, y = rows
    got = {r.dropped: r for r in linear.feature_ablation(splits.time_split(df)).filter("instrument_id = 1").collect()}
    assert len(got) == 34 and got["none"].r2_loss == 0 and got["core"].n_features == 16
    train, test = slice(0, 160), slice(160, 200)
    for name in ["none", *FEATURE_GROUPS, *FEATURES]:
        kept = [i for i, f in enumerate(FEATURES) if f != name and f not in FEATURE_GROUPS.get(name, [])]
        assert got[name].test_r2 == pytest.approx(ridge_r2(x[:, kept], y[:, 2], train, test), abs=1e-9)
    assert got[FEATURES[4]].r2_loss == pytest.approx(0, abs=1e-12)


def test_folds_and_horizons_equal_direct_fits(rows):
    df, x, y = rows
    folds = linear.walk_forward_r2(splits.walk_forward_blocks(df)).filter("instrument_id = 1").orderBy("fold").collect()
    want = [ridge_r2(x, y[:, 2], slice(0, 50 * k), slice(50 * k, 50 * k + 50), 0.0) for k in (1, 2, 3)]
    assert [(r.n_train, r.n_val) for r in folds] == [(50, 50), (100, 50), (150, 50)]
    assert [r.r2 for r in folds] == pytest.approx(want, abs=1e-7)
    assert folds[0].mean_r2 == pytest.approx(np.mean(want)) and folds[0].std_r2 == pytest.approx(np.std(want))
    marked = splits.walk_forward_folds(df).filter("role = 'validate'").select("fold", "seq")
    blocks = splits.walk_forward_blocks(df).select(F.col("block") - 1, "seq")
    assert set(map(tuple, marked.collect())) == {tuple(r) for r in blocks.collect() if r[0] >= 0}
    swept = {r.label: r for r in linear.horizon_r2(splits.time_split(df)).filter("instrument_id = 1").collect()}
    for k, label in enumerate(LABELS):
        assert swept[label].test_r2 == pytest.approx(ridge_r2(x, y[:, k], slice(0, 160), slice(160, 200)), abs=1e-9)


def test_negating_a_label_reverses_the_ranking(rows):
    df, x, y = rows
    got = quality.feature_screening(df).filter("instrument_id = 1").collect()
    order = {label: [r.feature for r in sorted((r for r in got if r.label == label and r.corr is not None),
                                               key=lambda r: r.signed_rank)] for label in LABELS}
    assert order["return_500ms"] == order["return_200ms"][::-1] and len(order["return_50ms"]) == 29
    assert {r.signed_rank for r in got if r.corr is None} == {30}
    assert {r.feature for r in got if r.n_collinear == 1} == {FEATURES[2], FEATURES[9]}
    for r in got:
        if r.corr is not None:
            want = np.corrcoef(x[:, FEATURES.index(r.feature)], y[:, LABELS.index(r.label)])[0, 1]
            assert r.corr == pytest.approx(want, abs=1e-9)
    assert "Hasbrouck" in feature_manifest(df.sparkSession).first().citations["effective_spread"]


def test_validation_tables_hold_every_number(spark):
    rng = np.random.default_rng(2)
    day = 86_400_000_000_000
    data = [(r, r, i * day // 40, i, float(rng.normal() * 1e-4), float(rng.normal() * 1e-4)) for r in (1, 2) for i in range(120)]
    scored = spark.createDataFrame(data, "run_id long, instrument_id long, ts_ns long, seq long, y double, p double")
    got = {tuple(r)[:5]: r.value for r in validation.validation_tables(scored).collect()}
    for name, point in [("regression_metrics", None), ("daily_metrics", None), ("latency_decay", "latency_ms"),
                        ("calibration_quantiles", "q"), ("threshold_pnl", None)]:
        table = getattr(validation, name)(scored)
        for r in table.collect():
            for c in set(table.columns) - {"run_id", "day", point}:
                key = (r.run_id, name, r["day"] if "day" in table.columns else None, float(r[point]) if point else None, c)
                assert got[key] == pytest.approx(r[c])
    assert len({k[1] for k in got}) == 11


def test_one_altered_value_is_found(spark, data_dir):
    from tickframe.plans import jobs

    root = f"{data_dir}/sf0.001"
    table = jobs.feature_table_job(spark, root)
    by_sql = quality.features_by_sql(jobs.label_snapshots_job(spark, root), spark.read.parquet(f"{root}/instruments.parquet"))
    seq, instrument = table.select("seq", "instrument_id").first()
    altered = table.withColumn("vol_ratio", F.when(F.col("seq") == seq, F.col("vol_ratio") + 1).otherwise(F.col("vol_ratio")))
    got = quality.compare_feature_tables(altered, by_sql).collect()
    assert len(got) == 30 * table.select("instrument_id").distinct().count()
    assert [(r.instrument_id, r.feature, r.n_different) for r in got if r.n_different] == [(instrument, "vol_ratio", 1)]
    assert not any(r.n_only_table or r.n_only_sql for r in got)
    assert sum(r.n_matched for r in got) == 30 * table.count()
    missing = quality.compare_feature_tables(table.filter(F.col("seq") != seq), by_sql).filter("n_only_sql > 0").collect()
    assert {(r.instrument_id, r.n_only_sql) for r in missing} == {(instrument, 1)}
