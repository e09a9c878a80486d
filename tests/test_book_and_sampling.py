import math

from pyspark.sql import functions as F

from tickframe.operators import book, labels, sampling
from util import events


def test_drop_crossed_keeps_only_strictly_uncrossed(spark):
    df = events(spark, [dict(bid=100, ask=101), dict(bid=100, ask=100), dict(bid=101, ask=100)])
    assert [r.seq for r in book.drop_crossed(df).collect()] == [0]


def test_clean_trims_spread_tails_with_rounded_bounds(spark):
    df = events(spark, [dict(bid=1000, ask=1000 + s) for s in range(1, 1001)])
    b = book.spread_bounds(book.drop_crossed(df)).first()
    assert (b.lo, b.hi) == (1.999, 999.001)
    assert book.clean_events(df).count() == 998


def test_quote_metrics_overflow_gives_null(spark):
    rows = [(1, [(-9223372036854775807, 9223372036854775807, 1, 1, 1, 1)]), (2, [])]
    feed = spark.createDataFrame(
        rows, "seq bigint, levels array<struct<bid_px:bigint,ask_px:bigint,bid_sz:bigint,"
              "ask_sz:bigint,bid_ct:bigint,ask_ct:bigint>>")
    out = {r.seq: r for r in book.quote_metrics(feed).collect()}
    assert out[1].spread is None and out[2].spread is None and out[2].mid_price is None


def test_sample_snapshots_example(spark):
    # Times 0, 10, 50, 50, 60, 220, 250 on a 50-unit clock pick rows 0, 3 and 4.
    df = events(spark, [dict(ts=t) for t in (0, 10, 50, 50, 60, 220, 250)])
    got = sorted(r.seq for r in sampling.sample_snapshots(df, 50).collect())
    assert got == [0, 3, 4]
    assert sampling.sample_snapshots(events(spark, [dict(ts=5)]), 50).count() == 0


def test_sample_snapshots_equals_distinct_asof_picks(spark):
    ts = [0, 3, 3, 7, 40, 41, 41, 90, 200, 201, 330]
    df = events(spark, [dict(ts=t) for t in ts])
    grid = sampling.time_grid(df, 20)
    picks = sampling.asof_backward(grid, df)
    assert grid.count() == math.ceil(330 / 20)
    distinct = sorted({r.seq for r in picks.collect()})
    assert distinct == sorted(r.seq for r in sampling.sample_snapshots(df, 20).collect())


def test_asof_carries_across_empty_chunks(spark):
    df = events(spark, [dict(ts=t) for t in (0, 5, 1000)])
    grid = spark.createDataFrame([(1, 500), (1, 999), (1, 1000)], "instrument_id bigint, tick_ns bigint")
    got = {r.tick_ns: r.seq for r in sampling.asof_lookup(
        grid, df, "tick_ns", [], chunk_ns=100).select("tick_ns", F.col("_match._tiev").alias("seq"))
        .collect()}
    assert got == {500: 1, 999: 1, 1000: 2}


def test_forward_returns_count_rows(spark):
    df = events(spark, [dict(ts=0, mid=100.0), dict(ts=10, mid=101.0), dict(ts=60, mid=102.0)])
    out = {r.seq: r for r in labels.forward_returns(df, (50, 100), 50).collect()}
    assert math.isclose(out[0].return_50ms, math.log(1.01), rel_tol=1e-12)
    assert out[2].return_50ms is None


def test_forward_returns_asof_uses_clock_time(spark):
    df = events(spark, [dict(ts=0, mid=100.0), dict(ts=10_000_000, mid=101.0),
                        dict(ts=60_000_000, mid=102.0)])
    out = {r.seq: r for r in labels.forward_returns_asof(df, (50,)).collect()}
    assert math.isclose(out[0].return_50ms_asof, math.log(1.02), rel_tol=1e-12)
    assert out[2].return_50ms_asof is None


def test_results_do_not_depend_on_partitioning(spark):
    df = events(spark, [dict(ts=(i * 7919) % 1000, instrument_id=i % 3) for i in range(300)])
    a = sorted(r.seq for r in sampling.sample_snapshots(df, 30).collect())
    b = sorted(r.seq for r in sampling.sample_snapshots(df.repartition(7), 30).collect())
    assert a == b


def test_sample_rows_exact_size_and_reproducible(spark):
    df = events(spark, [dict(ts=i) for i in range(50)])
    a = [r.seq for r in sampling.sample_rows(df, 20, 42).collect()]
    b = [r.seq for r in sampling.sample_rows(df.repartition(5), 20, 42).collect()]
    assert len(a) == 20 and len(set(a)) == 20 and sorted(a) == sorted(b)
    assert sampling.sample_rows(df, 500).count() == 50
