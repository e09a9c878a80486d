"""Run logs with changing columns, stage keys, day folders and per-run samples."""

from pyspark.sql import functions as F

from tickframe.operators import splits
from tickframe.operators.sampling import hash_key
from tickframe.plans.pipeline import materialize
from tickframe.plans.validation import scatter_sample
from tickframe.sources.tables import fingerprint, write_stage
from util import events


def test_a_replaced_file_in_a_subfolder_changes_the_key(spark, tmp_path):
    inner = tmp_path / "t" / "day=1"
    inner.mkdir(parents=True)
    (inner / "x").write_text("one")
    first = fingerprint(spark, [str(tmp_path / "t")])
    assert first == fingerprint(spark, [str(tmp_path / "t")])
    assert first != fingerprint(spark, [str(tmp_path / "t")], "other formula")
    (inner / "x").write_text("three")
    assert first != fingerprint(spark, [str(tmp_path / "t")])


def test_several_tasks_write_one_busy_day(spark, tmp_path):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        rows = spark.range(4000).select(F.lit("d").alias("day"), F.col("id").alias("ts_ns"))
        out = materialize(spark, rows, str(tmp_path / "e"), ["day"], ["ts_ns"])
        assert out.count() == 4000
        assert len(list((tmp_path / "e" / "day=d").glob("*.parquet"))) > 1
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_scatter_sample_is_the_lowest_hashes_of_each_run(spark):
    rows = spark.range(3000).select(
        F.when(F.col("id") < 2900, "big").when(F.col("id") < 2990, "small").alias("run_id"),
        F.col("id").alias("seq"), F.lit(0.1).alias("y"), F.lit(0.2).alias("p"))
    want = {}
    for r in rows.withColumn("h", hash_key(42, "run_id", "seq")).collect():
        want.setdefault(r.run_id, []).append((r.h, r.seq))
    got = {}
    for r in scatter_sample(rows, 100).collect():
        got.setdefault(r.run_id, set()).add(r.seq)
    assert got == {k: {s for _, s in sorted(v)[:100]} for k, v in want.items()}


def test_short_series_split_like_long_ones(spark):
    df = events(spark, [dict(ts=5, instrument_id=1)] + [dict(ts=9 - i, instrument_id=2) for i in range(3)])
    assert {(r.seq, r.split) for r in splits.time_split(df).collect()} == {
        (0, "test"), (3, "train"), (2, "train"), (1, "test")}
    assert {r.role for r in splits.walk_forward_folds(df).collect()} == {"train"}


def test_stages_are_packed_tightly(spark, tmp_path):
    write_stage(spark.range(10), str(tmp_path / "s"))
    assert [f.name.endswith(".zstd.parquet") for f in (tmp_path / "s").glob("part-*")].count(False) == 0
    assert spark.read.parquet(str(tmp_path / "s")).count() == 10
