"""Landing-zone accounting for decoded feed files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def ingest_report(feed_files: DataFrame, feed: DataFrame, rtype: str = "mbp-10") -> DataFrame:
    """One row per landed file: records that arrived, records kept, and a status.

    ``missing`` when no record arrived, ``short`` when fewer arrived than the
    manifest declares, else ``ok``.  Counting is one partial aggregation over
    the records; a bad file only changes its own row.
    """
    counts = feed.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("all_records"),
        F.count_if(F.col("rtype") == F.lit(rtype)).alias("kept_records"))
    all_ = F.coalesce(F.col("all_records"), F.lit(0)).cast("bigint")
    kept = F.coalesce(F.col("kept_records"), F.lit(0)).cast("bigint")
    status = (F.when(all_ == 0, F.lit("missing"))
              .when(F.col("declared_records").isNotNull()
                    & (all_ < F.col("declared_records")), F.lit("short"))
              .otherwise(F.lit("ok")))
    return (feed_files.join(counts, "file_id", "left")
            .select("file_id", "path", "session_date",
                    F.col("declared_records").cast("bigint").alias("declared_records"),
                    all_.alias("all_records"), kept.alias("kept_records"),
                    status.alias("status")))


# ---- The same reports in plain SQL over the stored tables (used as tests) ----

INGEST_REPORT_SQL = """
WITH c AS (
  SELECT file_id, count(*) AS all_records, count(*) FILTER (WHERE rtype = 'mbp-10') AS kept_records
  FROM feed_records GROUP BY file_id
)
SELECT f.file_id, f.path, f.session_date, CAST(f.declared_records AS BIGINT) AS declared_records,
       coalesce(c.all_records, 0) AS all_records, coalesce(c.kept_records, 0) AS kept_records,
       CASE WHEN coalesce(c.all_records, 0) = 0 THEN 'missing'
            WHEN f.declared_records IS NOT NULL AND coalesce(c.all_records, 0) < f.declared_records
              THEN 'short'
            ELSE 'ok' END AS status
FROM feed_files f LEFT JOIN c USING (file_id)
"""

FEED_TABLE_SHAPE_SQL = """
SELECT file_id, count(*) AS rows, 11 AS n_columns FROM feed_records GROUP BY ROLLUP (file_id)
"""
