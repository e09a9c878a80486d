"""Messages that feed files lost, repeated or delivered late."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SEQUENCE_BLOCK = 1 << 20
INGEST_BLOCK = 1 << 20


def _sequence_gaps(records: DataFrame) -> DataFrame:
    """Per file: records, distinct sequence numbers, missing numbers and the longest gap.

    Equal numbers collapse first.  Neighbouring numbers are compared inside blocks of the
    number range, then across blocks by each block's ends, so no task sorts a whole file.
    """
    numbers = records.groupBy("file_id", "sequence").agg(F.count("*").alias("n"))
    blocked = numbers.withColumn("block", F.expr(f"sequence div {SEQUENCE_BLOCK}"))
    near = Window.partitionBy("file_id", "block").orderBy("sequence")
    ends = (blocked.withColumn("gap", F.col("sequence") - F.lag("sequence").over(near) - 1)
            .groupBy("file_id", "block").agg(
                F.sum("n").alias("n"), F.count("*").alias("distinct"), F.max("gap").alias("gap"),
                F.min("sequence").alias("first"), F.max("sequence").alias("last")))
    across = F.col("first") - F.lag("last").over(Window.partitionBy("file_id").orderBy("block")) - 1
    return (ends.withColumn("across", across).groupBy("file_id").agg(
        F.sum("n").alias("n_records"), (F.sum("n") - F.sum("distinct")).alias("n_repeats"),
        (F.max("last") - F.min("first") + 1 - F.sum("distinct")).alias("n_missing"),
        F.coalesce(F.greatest(F.max("gap"), F.max("across")), F.lit(0)).alias("longest_gap")))


def _late_records(records: DataFrame) -> DataFrame:
    """Per file: records whose time is below that of a record ingested before them."""
    blocked = records.withColumn("block", F.expr(f"seq div {INGEST_BLOCK}"))
    before = Window.partitionBy("file_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    past = blocked.groupBy("file_id", "block").agg(F.max("ts_ns").alias("top")).select(
        "file_id", "block", F.max("top").over(before).alias("past"))
    within = Window.partitionBy("file_id", "block").orderBy("seq").rangeBetween(Window.unboundedPreceding, -1)
    return (blocked.withColumn("near", F.max("ts_ns").over(within)).join(past, ["file_id", "block"])
            .groupBy("file_id").agg(F.count_if(F.col("ts_ns") < F.greatest("near", "past")).alias("n_late")))


def feed_gap_report(feed_files: DataFrame, feed_records: DataFrame) -> DataFrame:
    """One row per feed file: records, repeats, missing sequence numbers, longest gap, late records.

    Numbers count as missing between the file's least and greatest one; what was lost before
    or after those leaves no trace in the records.  Files without records have zeros.
    """
    records = feed_records.select("file_id", "seq", "sequence", "ts_ns")
    counts = ["n_records", "n_repeats", "n_missing", "longest_gap", "n_late"]
    return (feed_files.select("file_id", "channel", "session_date")
            .join(_sequence_gaps(records), "file_id", "left").join(_late_records(records), "file_id", "left")
            .select("file_id", "channel", "session_date",
                    *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts]))


# The same report in plain SQL (used as a test).
FEED_GAP_REPORT_SQL = """
WITH r AS (
  SELECT *, max(ts_ns) OVER (PARTITION BY file_id ORDER BY seq
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS top
  FROM feed_records
), c AS (
  SELECT file_id, count(*) AS n_records, count(*) - count(DISTINCT sequence) AS n_repeats,
         max(sequence) - min(sequence) + 1 - count(DISTINCT sequence) AS n_missing,
         count(*) FILTER (WHERE ts_ns < top) AS n_late
  FROM r GROUP BY file_id
), g AS (
  SELECT file_id, max(step - 1) AS longest_gap FROM (
    SELECT file_id, sequence - lag(sequence) OVER (PARTITION BY file_id ORDER BY sequence) AS step
    FROM (SELECT DISTINCT file_id, sequence FROM feed_records))
  GROUP BY file_id
)
SELECT f.file_id, f.channel, f.session_date, coalesce(n_records, 0) AS n_records,
       coalesce(n_repeats, 0) AS n_repeats, coalesce(n_missing, 0) AS n_missing,
       coalesce(longest_gap, 0) AS longest_gap, coalesce(n_late, 0) AS n_late
FROM feed_files f LEFT JOIN c USING (file_id) LEFT JOIN g USING (file_id)
"""
