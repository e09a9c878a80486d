"""Distinct values are counted exactly, in as many tasks as their number asks for."""

import math

from tickframe.plans import quality


def test_distinct_values_are_counted_exactly_in_many_tasks(spark, monkeypatch):
    monkeypatch.setattr(quality, "DISTINCT_TASK_VALUES", 500)
    odd = [(None, 0.0), (0.0, 0.0), (-0.0, 0.0), (math.nan, 0.0), (math.nan, 0.0)]
    rows = spark.createDataFrame(odd + [(float(i % 700), 0.0) for i in range(2000)], "x double, same double")
    counts = quality.distinct_counts(rows, ["x", "same"], "double", rows.count())
    assert {r["column"]: r["n_distinct"] for r in counts.collect()} == {"x": 701, "same": 1}
    assert "REPARTITION_BY_NUM" in counts._jdf.queryExecution().toString()
    profile = {r["column"]: r["n_distinct"] for r in quality.column_profile(rows).collect()}
    assert profile == {"x": 701, "same": 1}
