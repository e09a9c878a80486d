"""A feature table kept up by day equals a full build; stopped feed jobs resume."""

import random
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F
from util import events

from tickframe.functions.features import feature_table
from tickframe.operators import book
from tickframe.operators.labels import label_snapshots
from tickframe.plans import pipeline
from tickframe.plans.daily import FeatureStore
from tickframe.schema import FEATURE_TABLE_COLUMNS

DAY = 86_400_000_000_000


def made_up_events(spark, days):
    """Busy, thin, one-day and late-starting instruments; some events just around midnight."""
    draw = random.Random(6)
    rows = []
    for instrument, per_day in [(1, [70] * days), (2, [9] * days), (3, [60, *[0] * (days - 1)]), (4, [0, 50, 0, 45][:days])]:
        for d, n in enumerate(per_day):
            times = sorted(draw.choice([draw.randint(0, 40_000_000_000), draw.randint(DAY - 10**9, DAY - 1)]) for _ in range(n))
            for t in times:
                bid = 1000 + draw.randint(-5, 5)
                rows.append(dict(instrument_id=instrument, ts=d * DAY + t, bid=bid, ask=bid + draw.choice([1, 1, 2, 2, 3, 0]),
                                 bid_sz=draw.randint(1, 50), ask_sz=draw.randint(1, 50)))
    return events(spark, rows).withColumn("day", book.utc_day())


def test_daily_updates_equal_a_full_build(spark, tmp_path):
    instruments = spark.createDataFrame([(i, 100) for i in range(1, 5)], "instrument_id long, price_scale long")
    rows = made_up_events(spark, 4)
    first = date(1970, 1, 1)
    store = FeatureStore(spark, str(tmp_path / "store"), instruments)
    store.begin(rows.filter("day <= '1970-01-02'"), first + timedelta(days=1))
    bounds = book.spread_bounds(book.drop_crossed(rows.filter("day <= '1970-01-02'")))

    def full(until):
        cleaned = book.trim_spread(book.drop_crossed(rows.filter(F.col("day") <= F.lit(until))).drop("day"), bounds)
        return feature_table(label_snapshots(cleaned, instruments), instruments)

    def close(got, want):
        got, want = ({r.seq: tuple(r) for r in d.select(*FEATURE_TABLE_COLUMNS).collect()} for d in (got, want))
        assert got.keys() == want.keys() and len(got) > 50
        for k, row in got.items():
            assert row == pytest.approx(want[k], rel=1e-12)

    close(store.features(), full(first + timedelta(days=1)))
    for d in (2, 3):
        day = first + timedelta(days=d)
        assert store.add_day(rows.filter(F.col("day") == F.lit(day)), day)
        assert store.added(day).count() > 0
        close(store.features(), full(day))
        before = store.features().count()
        assert not store.add_day(rows.filter(F.col("day") == F.lit(day)), day)
        assert store.features().count() == before == store.features().select("seq").distinct().count()


def test_a_stopped_extraction_redoes_only_unfinished_days(spark, tmp_path, monkeypatch):
    level = "named_struct('bid_px', 1L, 'ask_px', 2L, 'bid_sz', 1L, 'ask_sz', 1L, 'bid_ct', 1L, 'ask_ct', 1L)"
    feed = spark.range(12).select(
        F.col("id").alias("seq"), F.lit(1).cast("long").alias("file_id"), F.lit("mbp-10").alias("rtype"),
        F.lit(5).cast("long").alias("instrument_id"), (F.col("id") * (DAY // 2)).cast("long").alias("ts_ns"),
        F.lit("A").alias("action"), F.lit("B").alias("side"), F.lit(0).cast("smallint").alias("depth"),
        F.col("id").alias("sequence"), F.expr(f"array({level}, {level}, {level})").alias("levels"))
    stages = pipeline.Stages(str(tmp_path / "feed"))
    write, written = pipeline.write_stage, []

    def stop_at_third(df, path, partition_by=None):
        if len(written) == 2:
            raise RuntimeError("stopped")
        written.append(path)
        write(df, path, partition_by)

    monkeypatch.setattr(pipeline, "write_stage", stop_at_third)
    with pytest.raises(RuntimeError):
        pipeline.events_job(spark, feed, None, stages, days_at_once=2)
    monkeypatch.setattr(pipeline, "write_stage", lambda *a: (written.append(a[1]), write(*a)))
    got = pipeline.events_job(spark, feed, None, stages, days_at_once=2)
    assert sorted(r.seq for r in got.collect()) == list(range(12))
    assert len(written) == len(set(written)) == 3
