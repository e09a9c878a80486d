"""Streaming feed flattening and crossed-book removal.

Feed records are read as a file stream; each micro-batch is flattened to book
events and crossed or locked books are dropped, then appended to a Parquet
event table.  The file sink and the checkpoint together make the output
exactly-once: a restart resumes from the last committed batch and never
skips or repeats a record, whatever the micro-batch sizes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tickframe.streaming.sources import file_stream

from tickframe.operators.book import drop_crossed, feed_to_events


def clean_quotes(records: DataFrame, rtype: str = "mbp-10") -> DataFrame:
    """Stateless: flat book events of ``rtype`` with the best bid below the best ask."""
    return drop_crossed(feed_to_events(records, rtype))


def start_clean_quotes(spark: SparkSession, source: str, sink: str, checkpoint: str,
                       files_per_batch: int = 1, available_now: bool = True) -> StreamingQuery:
    """Stream ``source`` (a folder or pattern of feed-record Parquet files) into ``sink``."""
    stream = file_stream(spark, source, files_per_batch)
    writer = (clean_quotes(stream).writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start(sink)
