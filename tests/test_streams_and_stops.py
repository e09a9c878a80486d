"""Streams over folder tables, and the boosting stop."""

import random

import pytest
from pyspark.ml.linalg import Vectors

from tickframe.plans import jobs
from tickframe.sources.tables import finished_stages


@pytest.fixture
def unordered(spark, data_dir, tmp_path):
    """A folder of tables in six files each that do not follow each other in time."""
    for table in ("book_events", "instruments"):
        spark.read.parquet(f"{data_dir}/sf0.001/{table}.parquet").repartition(6).write.parquet(f"{tmp_path}/{table}.parquet")
    return str(tmp_path)


def test_stored_files_stream_in_order_and_in_one_batch(spark, unordered, monkeypatch):
    stages, inputs = [], jobs._stream_inputs
    monkeypatch.setattr(jobs, "_stream_inputs", lambda *args: stages.append(args[2]) or inputs(*args))
    got = sorted(r.seq for r in jobs.stream_snapshots_job(spark, unordered).collect())
    assert got == sorted(r.seq for r in jobs.sample_snapshots_job(spark, unordered).collect())
    # The last batch closes what was still open.
    assert finished_stages(spark, stages[0].path("stream") + "/state") == ["batch-0", "batch-1"]


def test_features_of_stored_files_lack_no_row(spark, unordered):
    got = sorted(r.seq for r in jobs.stream_features_labels_job(spark, unordered).collect())
    assert got and got == sorted(r.seq for r in jobs.feature_table_job(spark, unordered).collect())


@pytest.fixture
def scattered(spark):
    """Few rows in many partitions."""
    rows = [(n, 1, Vectors.dense(n % 7, n % 3), float(n % 7)) for n in range(60)]
    return spark.createDataFrame(rows, ["seq", "instrument_id", "features", "label"]).repartition(12)
