"""Tasks stay small however long one series is."""

from pyspark.sql import functions as F

from tickframe.operators.ordered import CHUNK, IDX, chunked


def test_a_busy_series_is_cut_into_several_chunks(spark):
    rows = spark.range(200_000).select(F.lit(1).alias("instrument_id"), F.col("id").alias(IDX))
    sizes = [r["count"] for r in chunked(rows, before=21, after=0).groupBy("instrument_id", CHUNK).count().collect()]
    assert len(sizes) >= 3 and max(sizes) < 100_000
