import math
import random

from pyspark.sql import functions as F

from tickframe.functions.features import add_features, feature_table
from tickframe.operators import labels, ordered, splits
from tickframe.schema import FEATURES
from util import events


def _series(spark, n=100, inst=1, seed=0):
    rnd = random.Random(seed)
    rows, mid = [], 10_000.0
    for i in range(n):
        mid += rnd.choice([-1, 0, 0, 1])
        rows.append(dict(ts=i * 50_000_000, instrument_id=inst, bid=int(mid) - 1, ask=int(mid) + 1,
                         mid=float(int(mid)), bid_sz=rnd.randint(0, 20), ask_sz=rnd.randint(0, 20)))
    return rows


def _instruments(spark):
    return spark.createDataFrame([(1, 100), (2, 1000)], "instrument_id bigint, price_scale bigint")


def test_warmup_and_label_losses(spark):
    snaps = events(spark, _series(spark, 100))
    lab = labels.forward_returns(snaps).dropna(subset=["return_500ms"])
    lab = lab.withColumn("mid_price_usd", F.col("mid_price") / 100.0)
    assert lab.count() == 90
    assert feature_table(lab, _instruments(spark)).count() == 69


def test_chunked_windows_equal_whole_series(spark):
    rows = _series(spark, 120, 1, 1) + _series(spark, 80, 2, 2)
    for i, r in enumerate(rows):
        r["ts"] = r["ts"] + i % 2
    snaps = events(spark, rows)
    small = {r.seq: r for r in add_features(snaps, _instruments(spark), chunk_rows=25).collect()}
    whole = {r.seq: r for r in add_features(snaps, _instruments(spark), chunk_rows=1 << 20).collect()}
    assert small.keys() == whole.keys()
    for k in whole:
        for f in FEATURES:
            a, b = small[k][f], whole[k][f]
            assert (a is None and b is None) or math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12), (k, f)


def test_later_rows_never_change_earlier_features(spark):
    rows = _series(spark, 60)
    full = {r.seq: r for r in add_features(events(spark, rows), _instruments(spark)).collect()}
    cut = {r.seq: r for r in add_features(events(spark, rows[:40]), _instruments(spark)).collect()}
    for k, r in cut.items():
        for f in FEATURES:
            assert r[f] == full[k][f]


def test_row_index_is_dense_per_series(spark):
    df = events(spark, [dict(ts=(i * 37) % 500 * 10**12, instrument_id=i % 2) for i in range(200)])
    idx = ordered.add_row_index(df, block_ns=10**13).collect()
    for inst in (0, 1):
        got = sorted(r._idx for r in idx if r.instrument_id == inst)
        assert got == list(range(100))


def test_split_sizes(spark):
    df = events(spark, [dict(ts=i) for i in range(100)])
    counts = {r.split: r["count"] for r in splits.train_val_test_split(df).groupBy("split").count().collect()}
    assert counts == {"train": 70, "val": 9, "test": 21}
    folds = splits.walk_forward_folds(events(spark, [dict(ts=i) for i in range(10)]))
    val = sorted((r.fold, r.seq) for r in folds.filter("role = 'validate'").collect())
    assert val == [(0, 4), (0, 5), (1, 6), (1, 7), (2, 8), (2, 9)]
    ts = splits.time_split(df)
    assert ts.filter("split = 'train'").agg(F.max("ts_ns")).first()[0] < \
        ts.filter("split = 'test'").agg(F.min("ts_ns")).first()[0]
