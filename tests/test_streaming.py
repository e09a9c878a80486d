import os
import tempfile
from tickframe.streaming import quotes


def _land(spark, df, folder, parts):
    """Write ``df`` as ``parts`` files in seq order, the way a landing zone fills up."""
    rows = df.orderBy("seq").collect()
    step = (len(rows) + parts - 1) // parts
    for i in range(parts):
        chunk = rows[i * step:(i + 1) * step]
        spark.createDataFrame(chunk, df.schema).coalesce(1).write.parquet(f"{folder}/part{i:03d}")


def test_clean_quotes_exactly_once_across_restarts(spark, data_dir):
    feed = spark.read.parquet(os.path.join(data_dir, "sf0.001", "feed_records.parquet"))
    work = tempfile.mkdtemp(prefix="stream-")
    landing = f"{work}/landing"
    _land(spark, feed, landing + "/a", 3)
    os.makedirs(landing, exist_ok=True)
    src = landing + "/*/part*"
    q = quotes.start_clean_quotes(spark, src, f"{work}/events", f"{work}/ckpt")
    q.awaitTermination()
    _land(spark, feed.limit(0), landing + "/b", 1)
    q = quotes.start_clean_quotes(spark, src, f"{work}/events", f"{work}/ckpt")
    q.awaitTermination()
    got = sorted(r.seq for r in spark.read.parquet(f"{work}/events").select("seq").collect())
    want = sorted(r.seq for r in quotes.clean_quotes(feed).select("seq").collect())
    assert got == want
